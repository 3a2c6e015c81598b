"""DuckDB statements of job results."""
