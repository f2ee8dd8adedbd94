"""Structured Streaming jobs over the live submission log."""
