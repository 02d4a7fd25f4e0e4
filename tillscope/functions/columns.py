"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, get, lit, size, sort_array


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))


def null_safe_isin(column: Column | str, values: Iterable) -> Column:
    """Test membership like ``isin``, but ``None`` matches null and the result is never null."""
    column, values = as_column(column), list(values)
    non_null_values = [value for value in values if value is not None]
    is_match = column.isNotNull() & column.isin(non_null_values)
    return is_match | column.isNull() if None in values else is_match


def array_median(values: Column) -> Column:
    """Return the median of a numeric array, or null if it is empty."""
    sorted_values = sort_array(values)
    last_index = size(values) - 1
    lower_mid, upper_mid = ((last_index + offset) / 2 for offset in (0, 1))
    return (
        get(sorted_values, lower_mid.cast("int"))
        + get(sorted_values, upper_mid.cast("int"))
    ) / 2


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))
