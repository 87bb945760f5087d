"""Column expressions and small per-batch helpers used by the operators."""
