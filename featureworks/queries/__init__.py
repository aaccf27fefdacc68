"""Predefined report queries. Each takes a SparkSession and the directory containing the Parquet tables."""
