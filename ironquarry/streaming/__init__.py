"""Structured Streaming jobs for inputs that arrive incrementally."""
