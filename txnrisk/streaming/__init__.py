"""Structured Streaming jobs over the live payment topic."""
