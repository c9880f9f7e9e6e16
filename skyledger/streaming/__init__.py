"""Structured Streaming jobs over landed current readings."""
