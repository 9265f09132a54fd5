"""Reusable DataFrame operators: dedup windows, joins, sinks and checks."""
