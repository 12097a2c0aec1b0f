"""DataFrame-to-DataFrame operators: transforms, joins, aggregates and checks."""
