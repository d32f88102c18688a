"""Reusable DataFrame operators: cleaning, joins, merges, keys, profiling
and data-quality checks."""
