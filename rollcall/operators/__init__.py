"""DataFrame operators: cleaning, joins, counts, report assembly and diagnostics."""
