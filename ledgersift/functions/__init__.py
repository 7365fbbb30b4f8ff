"""Column expressions for value parsing, CSV parsing, amounts and dates."""
