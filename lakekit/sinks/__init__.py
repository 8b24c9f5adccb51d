"""Sinks for exporting lake data to Parquet files, CSV files and relational databases."""
