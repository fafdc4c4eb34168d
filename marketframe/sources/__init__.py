"""Readers and writers: CSV, Parquet and Feather files, curve and factor files."""
