"""DataFrame -> DataFrame operators: cleaning, star schema, joins, reports and analytics."""
