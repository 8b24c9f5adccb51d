"""SQL over lake tables, and YAML workflows of SQL steps that keep derived tables up to date."""
