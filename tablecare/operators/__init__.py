"""Table operators: masks, joins, purges, loads, aggregates, rankings and numbering."""
