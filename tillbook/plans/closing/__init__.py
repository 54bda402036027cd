"""Persisted results for the daily close, and jobs that refresh them when source data changes."""
