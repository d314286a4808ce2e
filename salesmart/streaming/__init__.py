"""Structured Streaming jobs: running aggregates and the customer upsert."""
