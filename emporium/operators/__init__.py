"""Reusable DataFrame operators: deduplication, dense keys, joins, aggregation, storage."""
