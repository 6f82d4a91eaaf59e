"""Reusable DataFrame operators: dedup, ranking, aggregation, joins and key checks."""
