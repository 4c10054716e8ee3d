"""Structured Streaming jobs over the bar topic."""
