"""Data quality checks for landed data and the store."""
