"""Column expressions and small per-value helpers used inside the operators."""
