"""Structured Streaming jobs that consume the landing area and the request log."""
