"""Column functions: built-in Spark expressions, plus the vectorized XML helpers."""
