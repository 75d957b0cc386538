"""Structured Streaming jobs over the raw collector feed."""
