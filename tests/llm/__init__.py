"""Tests for the corpus operators. All texts, addresses and corrupt files are synthetic test data."""
