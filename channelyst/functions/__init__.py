"""Column-level building blocks: exact money rounding, dates, labels, totals, joins, ranking."""
