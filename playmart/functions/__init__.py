"""Column expressions for calendar arithmetic, text normalization and number parsing."""
