"""Structured Streaming jobs that incrementally update tables as rating and tag files arrive."""
