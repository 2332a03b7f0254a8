"""Structured Streaming jobs that keep revenue aggregates current."""
