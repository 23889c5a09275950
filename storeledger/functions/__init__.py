"""Column expressions: codes and flags, business-rule predicates, rounding and display text."""
