"""Histograms of daily metrics.

A histogram has one row per metric and bin, including empty bins. Each bin covers ``[lo, hi)``,
except the last, which also includes ``hi``. The inputs have one row per date, so window sizes
scale with the number of dates rather than the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillscope.functions.columns import integer_divide
from tillscope.functions.time import date_of
from tillscope.operators.activity import aggregate_activity_and_turnover, events_by_day
from tillscope.operators.revenue import turnover_by_day
from tillscope.schema import METRICS
from tillscope.workspace import materialize

BINS = 20


def _count_days_per_bin(
    daily_values: DataFrame, own_bin: Column, last_bin: Column, lo: Column, hi: Column
) -> DataFrame:
    """Count days per bin, exploding each day across all bins to keep empty ones without a join."""
    return (
        daily_values.withColumn("bin", explode(sequence(lit(0), last_bin.cast("long"))))
        .groupBy(
            "metric",
            "bin",
            lo.cast("double").alias("lo"),
            hi.cast("double").alias("hi"),
        )
        .agg(count_if(col("bin") == least(own_bin, last_bin)).alias("num_days"))
    )


def bin_counts(
    daily: DataFrame, metrics: Sequence[str] = METRICS, bins: int = BINS
) -> DataFrame:
    """Group daily counts into integer-width bins starting at zero.

    The width is the maximum value divided by ``bins``, rounded down, so the actual number of
    bins may differ from ``bins``, and the last bin may be narrower than the rest.
    """
    metric_max = greatest(F.max("value").over(Window.partitionBy("metric")), lit(1))
    daily_values = daily.unpivot([], list(metrics), "metric", "value").withColumn(
        "top", metric_max
    )
    upper_bound = col("top")
    bin_index = col("bin")
    width = greatest(integer_divide(upper_bound, bins), lit(1))
    return _count_days_per_bin(
        daily_values,
        own_bin=integer_divide(col("value"), width),
        last_bin=integer_divide(upper_bound - 1, width),
        lo=bin_index * width,
        hi=least((bin_index + 1) * width, upper_bound),
    )


def bin_amounts(
    daily: DataFrame, amount_col: str = "turnover", bins: int = BINS
) -> DataFrame:
    """Group daily amounts into equal-width bins from min to max, or one bin if all are equal.

    Nulls are skipped. Bins are computed in integer cents, so an amount exactly on a bin edge
    always falls into the upper bin.
    """
    metric_window = Window.partitionBy("metric")
    daily_values = (
        daily.unpivot([], amount_col, "metric", "amount")
        .select("metric", (col("amount") * 100).cast("decimal(30,0)").alias("cents"))
        .filter(col("cents").isNotNull())
        .select(
            "*",
            F.min("cents").over(metric_window).alias("low"),
            F.max("cents").over(metric_window).alias("high"),
        )
    )
    min_cents = col("low")
    range_cents = col("high") - col("low")

    def get_bin_edge(bin_index: Column) -> Column:
        return (min_cents * bins + bin_index * range_cents).cast("double") / (
            100 * bins
        )

    return _count_days_per_bin(
        daily_values,
        own_bin=integer_divide(
            (col("cents") - min_cents) * bins, greatest(range_cents, lit(1))
        ),
        last_bin=when(range_cents > 0, bins - 1).otherwise(0),
        lo=get_bin_edge(col("bin")),
        hi=get_bin_edge(col("bin") + 1),
    )


def daily_count_histogram(
    events: DataFrame, metrics: Sequence[str] = METRICS, bins: int = BINS
) -> DataFrame:
    """Build a histogram of each daily activity metric."""
    return bin_counts(events_by_day(events), metrics, bins)


def turnover_histogram(events: DataFrame, bins: int = BINS) -> DataFrame:
    """Build a histogram of daily turnover."""
    return bin_amounts(turnover_by_day(events), "turnover", bins)


def build_daily_histograms(events: DataFrame, bins: int = BINS) -> DataFrame:
    """Build histograms of all five metrics and turnover in a single pass over the log."""
    daily = materialize(aggregate_activity_and_turnover(events, date_of()))
    return bin_counts(daily, METRICS, bins).unionByName(
        bin_amounts(daily, "turnover", bins)
    )


def with_bin_midpoints(histogram: DataFrame) -> DataFrame:
    """Add ``mid``, the centre of each bin, for plotting with ``num_days`` as the weight."""
    return histogram.withColumn("mid", (col("lo") + col("hi")) / 2)
