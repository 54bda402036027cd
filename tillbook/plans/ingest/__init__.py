"""Ingestion jobs for source snapshots, offline till exports and the change feed."""
