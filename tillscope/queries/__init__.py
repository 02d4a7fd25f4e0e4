"""Predefined queries. Each takes a SparkSession and the directory containing the shop's tables.

Queries use the shop's default settings and cast monetary amounts to double after the final
aggregation. Queries that persist data write to the shared checkpoint directory.

The ``*_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL and is
not designed to scale. The tests check that both return the same result.
"""
