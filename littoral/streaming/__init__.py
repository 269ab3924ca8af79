"""Structured Streaming jobs over mask messages and their results."""
