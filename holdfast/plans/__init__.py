"""Batch jobs that compose operators and models and handle their I/O."""
