"""Structured Streaming jobs over sheet files as they land."""
