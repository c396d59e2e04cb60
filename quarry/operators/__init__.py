"""``DataFrame -> DataFrame`` operators: projection, cleaning, joins, aggregates,
ordered scans, nested data, partitioning, audit and custom Python logic."""
