"""Row-level expressions implemented entirely with Spark's built-in functions."""
