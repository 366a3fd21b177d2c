"""Sinks that prevent corrupt or duplicate output when a job is interrupted or retried."""
