"""Audit checks on the source data and the reports derived from it."""
