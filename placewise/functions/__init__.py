"""Column expressions for names, JSON values, HTML and vectors."""
