"""Structured Streaming jobs over the engagement log."""
