"""General DataFrame operators: filters, joins, fills and numbering."""
