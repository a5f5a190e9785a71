"""Structured Streaming jobs over the delivery change log."""
