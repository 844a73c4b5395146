"""Structured Streaming jobs over inspection and incident feeds."""
