"""Column expression helpers. Each takes column names or SQL expressions and returns a Column."""
