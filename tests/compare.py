"""Helpers for comparing results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df, key_column, *value_columns):
    """Collect a DataFrame as a dict mapping each unique key to a value or tuple of values."""
    rows = collect_sorted_rows(df, key_column, *value_columns)
    mapping = {row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows), f"{key_column} is not unique"
    return mapping


def connect_duckdb(tables_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _to_multiset(rows):
    """Count rows, rounding doubles because their low-order bits depend on evaluation order."""
    return Counter(
        tuple(f"{value:z.13g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(df, expected_rows):
    actual = _to_multiset(_to_tuples(df.toArrow()))
    expected = _to_multiset(expected_rows)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:5]}, missing: {missing[:5]}"


def assert_matches_sql(df, sql, tables_dir):
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
