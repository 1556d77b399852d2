"""Column expressions for text, dates, JSON and landing keys."""
