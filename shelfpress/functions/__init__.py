"""Column expressions, plus small scalar helpers for operations that have no Spark built-in."""
