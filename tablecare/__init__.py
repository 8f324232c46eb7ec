"""tablecare: pseudonymise, purge, load and report on linked hospital tables with Spark.

Every job is a function from DataFrames to DataFrames built on Spark's own
expressions, joins and aggregations, so it runs unchanged from a laptop to a
large cluster.  See the README for the map of modules.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
