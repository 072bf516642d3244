"""Column expressions and aggregate measures, all built from Spark's built-in functions."""
