"""Declared schemas and readers for tables, landing folders and message logs."""
