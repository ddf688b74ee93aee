"""Road accident analytics on Spark: builds clean tables, reports and streaming aggregates from raw CSV files."""

__version__ = "0.1.0"
