"""Rankings that avoid shuffling all rows of a period into a single task.

A log has few periods and each holds a large share of the users or products, so ``rank()`` over
a period becomes a bottleneck when many rows tie. These functions first compute the values that
determine the ranking in a small lookup table, then join against it to filter or label the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillscope.functions.columns import as_column
from tillscope.operators.joins import null_safe_join
from tillscope.workspace import materialize


def top_with_ties(df: DataFrame, period: str, value_column: str, k: int) -> DataFrame:
    """Return rows ranked ``k`` or better by ``value_column`` in their period, with their ``rank``.

    Ties share a rank and leave a gap. Nulls rank last.
    """
    rank_window = Window.partitionBy(period).orderBy(desc_nulls_last(value_column))
    top_values = (
        df.select(
            period, value_column, row_number().over(rank_window).alias("position")
        )
        .filter(col("position") <= k)
        .groupBy(period, value_column)
        .agg(F.min("position").cast("long").alias("rank"))
    )
    # The lookup table and each task's shuffle output have at most k rows per calendar period.
    return null_safe_join(df, broadcast(top_values), [period, value_column])


def top_overall(df: DataFrame, value_column: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by value, breaking ties by ascending key. Nulls sort last."""
    return df.orderBy(desc_nulls_last(value_column), asc_nulls_last(key)).limit(k)


def rank_counts(df: DataFrame, period: str, count_column: str) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the same period with a higher count.

    Only the distinct counts are sorted, and n events produce at most sqrt(2n) of them.
    """
    higher_counts_window = (
        Window.partitionBy(period)
        .orderBy(desc(count_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("tied").over(higher_counts_window), lit(0)) + 1
    histogram = df.groupBy(period, count_column).agg(count("*").alias("tied"))
    return null_safe_join(
        df,
        histogram.select(period, count_column, rank.alias("rank")),
        [period, count_column],
    )


def with_preceding_total(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``preceding``: the running total of ``weight`` per group, excluding the current row.

    ``order_by`` must uniquely order the rows of a group. Rows are split into evenly sized range
    partitions, regardless of group boundaries. Each partition is summed independently, and only
    the partition totals are combined in a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(group_key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    offsets = (
        partitioned.groupBy(group_key, "_range")
        .agg(F.sum(weight).alias("_total"))
        .withColumn(
            "_offset",
            sum_preceding("_total", Window.partitionBy(group_key).orderBy("_range")),
        )
    )
    local_prefix_sum = sum_preceding(
        weight, Window.partitionBy(group_key, "_range").orderBy(*order_by)
    )
    return (
        null_safe_join(
            partitioned.withColumn("preceding", local_prefix_sum),
            offsets,
            [group_key, "_range"],
        )
        .withColumn("preceding", col("preceding") + col("_offset"))
        .drop("_range", "_total", "_offset")
    )


def most_frequent(value: Column | str, count_column: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, choosing the lowest value on a tie."""
    candidate = struct(
        (-col(count_column)).alias("rarity"), as_column(value).alias("value")
    )
    return F.min(when(isnotnull(value), candidate))["value"]
