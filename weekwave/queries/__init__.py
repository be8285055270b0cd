"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new directory
under ``spark.checkpoint.dir``. Where the result can be expressed in SQL, the query is paired with a DuckDB
statement that the tests use as an independent reference implementation.
"""
