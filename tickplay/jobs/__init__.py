"""Batch jobs that run analyses and write the results to the given paths."""
