"""Shared column expressions, surrogate keys and distributed ranks."""
