"""Column expressions shared across jobs, implemented entirely with built-in Spark functions."""
