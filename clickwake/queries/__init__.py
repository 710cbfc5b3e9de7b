"""Queries that run each job to completion on a directory of shop tables.

Each query is a function of `(spark, sf_dir)` that returns a DataFrame. It writes any stored data
to a fresh `Workspace` and returns the contents of its sink. The `*_SQL` constants are independent
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
