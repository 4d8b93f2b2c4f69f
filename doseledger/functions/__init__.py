"""Column expressions: arithmetic with explicit edge cases, exact means and text parsing."""
