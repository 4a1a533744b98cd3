"""Predefined queries over a dataset directory, each a function of ``(spark, sf_dir)``.

Queries that write tables use a new work directory. Where a query can be expressed in SQL, a constant
next to the function holds the equivalent DuckDB query, and the tests compare the two results.
"""
