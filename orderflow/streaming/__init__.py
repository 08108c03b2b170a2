"""Structured Streaming jobs over the UK invoice feed."""
