"""Table operators: filters, joins, top-1 per key, counts and set operations."""
