"""Column expressions. All use built-in Spark functions and support both batch and streaming DataFrames."""
