"""Batch jobs that read from the given locations, chain operators and write the results."""
