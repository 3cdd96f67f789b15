"""Generic DataFrame operators: deduplication, key numbering, joins, aggregates, checks."""
