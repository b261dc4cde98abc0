"""Structured Streaming versions of the batch jobs, for continuously arriving data."""
