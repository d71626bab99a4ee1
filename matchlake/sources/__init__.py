"""Readers and writers: Parquet inputs, JSON feeds, CSV, versioned storage, the catalog and JDBC."""
