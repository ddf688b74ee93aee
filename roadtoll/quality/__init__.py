"""Data quality checks for the raw and clean tables, and proposed repairs."""
