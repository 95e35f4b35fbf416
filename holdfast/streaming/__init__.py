"""Structured Streaming jobs that update tables incrementally as usage events arrive."""
