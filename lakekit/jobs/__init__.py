"""Built-in jobs for a CRM data lake.

A job takes a Spark session and `data_dir`, the directory containing each input as `<table>.parquet`, and returns
a DataFrame. Jobs that write tables create their own lake, so runs are isolated from each other.
"""
