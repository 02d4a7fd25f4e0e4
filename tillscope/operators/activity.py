"""Event counts by period and user, and rankings of the most active users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    row_number,
    when,
)

from tillscope.functions.columns import any_of
from tillscope.functions.metrics import metric_counts, sum_columns
from tillscope.functions.money import amount_paid
from tillscope.functions.time import date_of, month_of, month_start
from tillscope.operators.joins import null_safe_join
from tillscope.schema import METRICS

TOP_USERS = 10


def _select_metrics_first(counts: DataFrame) -> DataFrame:
    return counts.select(
        *METRICS, *(name for name in counts.columns if name not in METRICS)
    )


def count_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the five metrics per key, with the metric columns before the key columns."""
    return _select_metrics_first(events.groupBy(*keys).agg(*metric_counts()))


def roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum a table of the five metrics to a coarser grain."""
    return _select_metrics_first(counts.groupBy(*keys).agg(*sum_columns(METRICS)))


def aggregate_activity_and_turnover(
    events: DataFrame, *keys: Column | str
) -> DataFrame:
    """Compute the five metrics and ``turnover`` per key in a single pass."""
    return events.groupBy(*keys).agg(
        *metric_counts(), F.sum(amount_paid()).alias("turnover")
    )


def events_by_day(events: DataFrame) -> DataFrame:
    """Compute the five metrics for each date with events."""
    return count_events(events, date_of())


def events_by_month(events: DataFrame) -> DataFrame:
    """Compute the five metrics for each month with events."""
    return count_events(events, month_start()).withColumn("month", month_of("month"))


def events_total(events: DataFrame) -> DataFrame:
    """Return the five metric totals in one row. They are null, not zero, if the log is empty."""
    totals = events.agg(*metric_counts(), count("*").alias("num_rows"))
    return totals.select(*(when(col("num_rows") > 0, col(m)).alias(m) for m in METRICS))


def user_events_by_day(events: DataFrame) -> DataFrame:
    """Compute the five metrics per user and date."""
    return count_events(events, "user_id", date_of())


def user_events_by_month(events: DataFrame) -> DataFrame:
    """Compute the five metrics per user and month."""
    return count_events(events, "user_id", month_start()).withColumn(
        "month", month_of("month")
    )


def get_period_leaders(
    user_counts: DataFrame,
    period_col: str,
    metrics: Sequence[str] = METRICS,
    drop_zero: bool = False,
) -> DataFrame:
    """Return the top users per period and metric, including ties, from per-user period counts.

    If an event type never occurs in a period, all of the period's users tie at zero and are
    returned, unless ``drop_zero`` is set. Comparing against each period's maxima keeps those users
    distributed across partitions and avoids a sort.
    """
    period_maxima = user_counts.groupBy(period_col).agg(
        *(F.max(m).alias(f"peak_{m}") for m in metrics)
    )
    is_leader = {m: col(m) == col(f"peak_{m}") for m in metrics}
    # Safe to broadcast: the maxima have one row per calendar period, regardless of log size.
    leaders = (
        null_safe_join(user_counts, broadcast(period_maxima), [period_col])
        .filter(any_of(is_leader.values()))
        .select(
            "user_id",
            period_col,
            *(when(is_leader[m], col(m)).alias(m) for m in metrics),
        )
        .unpivot(["user_id", period_col], list(metrics), "metric", "value")
        .filter(col("value") >= (1 if drop_zero else 0))
    )
    return leaders.select("metric", "user_id", "value", period_col)


def top_users_by_day(
    events: DataFrame, metrics: Sequence[str] = METRICS, drop_zero: bool = False
) -> DataFrame:
    """Return the users with the highest count per metric and date, including ties."""
    return get_period_leaders(user_events_by_day(events), "date", metrics, drop_zero)


def top_users_by_month(
    events: DataFrame, metrics: Sequence[str] = METRICS, drop_zero: bool = False
) -> DataFrame:
    """Return the users with the highest count per metric and month, including ties."""
    return get_period_leaders(user_events_by_month(events), "month", metrics, drop_zero)


def get_overall_leaders(
    user_counts: DataFrame, metrics: Sequence[str] = METRICS, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users per metric from per-user counts, breaking ties by lowest id.

    Spark applies the limit in every task before the shuffle, so few rows reach the window.
    """
    rank_window = Window.partitionBy("metric").orderBy(
        desc("value"), asc_nulls_last("user_id")
    )
    return (
        user_counts.unpivot("user_id", list(metrics), "metric", "value")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select("metric", "value", "user_id")
    )


def most_active_users(
    events: DataFrame, metrics: Sequence[str] = METRICS, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users per metric over the entire event log."""
    return get_overall_leaders(count_events(events, "user_id"), metrics, k)
