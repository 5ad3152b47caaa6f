"""Predefined queries over a data directory containing the standard tables (see :mod:`pixelfold.sources.tables`).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output files are written to a new directory under
``spark.checkpoint.dir``. Constants named ``..._SQL`` define the equivalent DuckDB queries, which the tests use to
compute the expected results.
"""
