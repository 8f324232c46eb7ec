"""Ready-made jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

Each module also carries reference SQL (DuckDB dialect, tables as views
under their names) stating what its jobs return, used by the tests.
"""
