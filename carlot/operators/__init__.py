"""Reusable DataFrame operators: dedup, joins, windows, incremental maintenance,
type-2 history and data-quality checks. Column names are parameters throughout."""
