"""End-to-end workflows that chain extraction, loading and reporting."""
