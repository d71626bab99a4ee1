"""Tests for the matchlake library."""
