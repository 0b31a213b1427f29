"""Structured Streaming jobs over the tick topic."""
