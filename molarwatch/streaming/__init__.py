"""Structured Streaming jobs over arriving review submissions."""
