"""Column helpers that the corpus operators share. All of them are built-in expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64


def with_struct_fields(
    table: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Add fields of a struct as columns, in place of any that have their names."""
    return table.withColumns({field: struct[field] for field in fields})


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """A text's bytes, and none for null. Tasks read bytes, so invalid UTF-8 can't fail them."""
    return text_or_empty(column).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """A join key that is never null, and tells rows apart even if ids repeat or are missing."""
    return F.struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return transform(array(value), lambda bound: use(bound))[0]
