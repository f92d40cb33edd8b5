"""Predefined queries. Each takes a Spark session and the input data directory.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return the
data read back from it. Where a query can be expressed in SQL, a constant named after it holds the
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
