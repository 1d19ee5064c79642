"""Readers and writers for SAS, JSON Lines, CSV and Parquet on any Hadoop-compatible file system."""
