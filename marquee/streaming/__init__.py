"""Structured Streaming jobs that keep rating counts and film tables current."""
