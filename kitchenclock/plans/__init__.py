"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables also take an ``output`` directory, which defaults to a scratch directory. The ``sql``
directory has DuckDB reference implementations of most queries, used to verify the results independently.
"""
