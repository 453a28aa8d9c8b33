"""Structured Streaming jobs over news files that keep arriving."""
