"""Structured Streaming versions of the capture cycle."""
