"""Structured Streaming jobs that incrementally update tables as preferences and baskets arrive."""
