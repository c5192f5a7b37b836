"""Column expression builders and shared constants."""
