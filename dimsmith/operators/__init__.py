"""Table operators: temporal filters, joins, type-2 maintenance, run log logic."""
