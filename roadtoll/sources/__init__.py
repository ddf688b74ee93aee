"""Readers and writers: delivered files, feed files, Parquet tables and the shared scratch folder."""
