"""Football event data on Spark: from raw JSON to validated tables, KPIs, reports and models."""

__version__ = "0.1.0"
