"""Column expressions and small helpers for writing them."""
