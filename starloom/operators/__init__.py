"""Reusable relational steps: filters, joins, per-key selection, ranking,
surrogate keys, load modes and data-quality checks.  Each takes and returns
DataFrames and does no I/O unless its name says it writes."""
