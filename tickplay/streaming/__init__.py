"""Structured Streaming jobs that resume from a checkpoint after any shutdown or failure."""
