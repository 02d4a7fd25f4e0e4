"""Logging gap detection: distinguishes tracking outages from low-traffic days.

Low traffic reduces all event types proportionally, while an outage affects only the failed
tracker's type. After one pass over the log, all tables and windows scale with the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    datediff,
    greatest,
    lag,
    least,
    lit,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillscope.functions.columns import array_median
from tillscope.functions.metrics import sum_columns
from tillscope.operators.activity import events_by_day
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.schema import TYPE_METRICS

SURGE_LEVEL = 1.5
NUM_SIMILAR_DAYS = 3
# Maximum number of consecutive dates with no rows that a single outage can span.
MAX_GAP_DAYS = 7
# Converts a median absolute deviation (MAD) to a standard deviation for normal data.
MAD_SCALE_FACTOR = 1.4826


def _with_activity_levels(daily_counts: DataFrame) -> DataFrame:
    """Add ``others``, the other types' counts relative to their means, and the day's ``level``.

    One type at normal volume rules out low traffic, since several trackers may fail at once. High
    traffic requires most types to be elevated, since a crawler can inflate a single type.
    """
    metric_level = struct("metric", try_divide("recorded", "mean").alias("level"))
    levels = sort_array(collect_list(metric_level).over(Window.partitionBy("date")))
    return (
        daily_counts.withColumn(
            "mean", avg("recorded").over(Window.partitionBy("metric"))
        )
        .filter(col("mean") > 0)
        .withColumn(
            "others", F.filter(levels, lambda x: x.metric != col("metric")).level
        )
        .filter(size("others") > 0)
        .withColumn("level", least(array_max("others"), lit(1.0)))
        .withColumn("level", greatest("level", array_median(col("others"))))
    )


def _with_expected_counts(daily_levels: DataFrame) -> DataFrame:
    """Add ``expected``, the event type's mean count scaled by the day's activity level.

    Traffic surges have a different event mix: the day before a sale has many cart events but few
    purchases. Surge days are therefore estimated from the days most similar in the other types.
    """
    day_stats = struct(
        "date", "others", try_divide("recorded", "level").alias("per_level")
    )

    def with_distance(other: Column) -> Column:
        diffs = zip_with(other.others, "others", lambda a, b: F.abs(sqrt(a) - sqrt(b)))
        return struct(array_max(diffs), other.date, other.per_level.alias("per_level"))

    other_days = F.filter("days", lambda other: other.date != col("date"))
    similar_days = F.slice(
        sort_array(transform(other_days, with_distance)), 1, NUM_SIMILAR_DAYS
    )
    level = col("level")
    surge_expected = greatest("mean", level * array_median(similar_days.per_level))
    all_days = collect_list(when(level > 0, day_stats)).over(
        Window.partitionBy("metric")
    )
    expected = when(level > SURGE_LEVEL, surge_expected).otherwise(level * col("mean"))
    return (
        daily_levels.withColumn("days", all_days)
        .withColumn("expected", expected)
        .drop("days")
    )


def _shortfall_z_score() -> Column:
    """Return the shortfall from the expected count, in Poisson standard deviations."""
    return 2 * (sqrt(col("expected") + 0.375) - sqrt(col("recorded") + 0.375))


def detect_logging_gaps(
    events: DataFrame, max_share: float = 0.3, min_deviations: float = 5
) -> DataFrame:
    """Find date ranges with a likely tracking outage for an event type.

    On each day in a range, less than ``max_share`` of the ``expected`` events were ``recorded``.
    The total shortfall must reach ``min_deviations`` robust standard deviations for that type, so a
    rare type's gap is detected once it lasts long enough. No prior baseline period is required.
    """
    daily_counts = events_by_day(filter_timestamped_events(events))
    daily_counts = daily_counts.unpivot(
        "date", list(TYPE_METRICS), "metric", "recorded"
    )
    metric_window = Window.partitionBy("metric")
    ordered_window = metric_window.orderBy("date")
    robust_stddev = MAD_SCALE_FACTOR * median(F.abs(_shortfall_z_score())).over(
        metric_window
    )
    is_within_max_gap = (
        datediff("date", lag("date").over(ordered_window)) <= MAX_GAP_DAYS + 1
    )
    continues_outage = lag("is_low").over(ordered_window) & is_within_max_gap
    return (
        _with_expected_counts(_with_activity_levels(daily_counts))
        .withColumn("is_low", col("recorded") < max_share * col("expected"))
        .withColumn("deviation", greatest(robust_stddev, lit(1.0)))
        .withColumn("first_date", when(continues_outage, None).otherwise(col("date")))
        .withColumn("first_date", F.max("first_date").over(ordered_window))
        .filter("is_low")
        .groupBy("metric", "first_date", "deviation")
        .agg(F.max("date").alias("last_date"), *sum_columns(["recorded", "expected"]))
        .filter(_shortfall_z_score() >= min_deviations * col("deviation"))
        .drop("deviation")
    )
