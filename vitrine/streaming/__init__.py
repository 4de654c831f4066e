"""Structured Streaming jobs over a click log that arrives as files."""
