"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job on a directory of input tables.

Queries that write output use a new workspace in the shared directory and read their results back from it.
The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
