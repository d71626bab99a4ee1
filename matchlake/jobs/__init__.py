"""Idempotent batch write jobs. Each takes DataFrames and an output location."""
