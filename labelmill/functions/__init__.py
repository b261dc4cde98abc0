"""Column expressions, and executor-side helpers for operations that have no Spark built-in."""
