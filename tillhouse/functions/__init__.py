"""Column expression helpers. Column name arguments must be plain SQL identifiers."""
