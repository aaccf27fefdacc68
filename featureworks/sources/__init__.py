"""Readers for Parquet tables, CSV files and image directories, plus the versioned table format for job output."""
