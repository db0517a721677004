"""Structured Streaming jobs that incrementally update feature and score tables."""
