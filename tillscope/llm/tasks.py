"""Helpers for applying row-wise Python functions to Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROW_BATCH_SIZE = 256


def iter_values(column: pa.Array) -> Iterator:
    """Yield a column's Python values, converting in chunks to avoid a full copy of the batch."""
    for start in range(0, len(column), ROW_BATCH_SIZE):
        yield from column.slice(start, ROW_BATCH_SIZE).to_pylist()


def apply_to_rows(func: Callable, return_type: str, *args: Column) -> Column:
    """Apply ``func`` row-wise to ``args`` in an Arrow UDF with the DDL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), ROW_BATCH_SIZE):
            values = (
                column.slice(start, ROW_BATCH_SIZE).to_pylist() for column in columns
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, spark_type)(*args)
