"""Column expressions and array helpers that run on executors."""
