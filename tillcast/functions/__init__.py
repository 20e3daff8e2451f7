"""Column expressions: field parsing, forecast IDs and error metrics."""
