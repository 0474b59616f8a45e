"""Predefined queries that run each job and report on a data directory with default parameters.

Each query takes `(spark, data_dir)` and returns a DataFrame, where `data_dir` contains the tables defined in
`sources.inputs`. Queries that write tables also accept an `output` directory, which defaults to a new
scratch directory that lasts for the lifetime of the Spark application.

The `sql` directory contains DuckDB reference implementations of the exact queries, for tests to compare against.
"""
