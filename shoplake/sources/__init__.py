"""Reading and writing tables: source tables, CSV landing, Parquet sinks and
the scratch area for intermediate tables."""
