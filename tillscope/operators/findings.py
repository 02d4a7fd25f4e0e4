"""Follow-up queries that run on reports rather than on the raw event log.

``leaders`` is a daily leaderboard for one metric, and ``rankings`` is a monthly best-seller list.

Users and months are filtered after aggregation, not before. If a report is not materialized,
Spark would push an earlier filter down into one branch of its ranking plan, and the two branches
could no longer reuse a single scan of the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, try_divide

from tillscope.operators.ranking import top_overall, with_preceding_total
from tillscope.schema import AMOUNT_TYPE, TYPE_METRICS


def compute_event_share(totals: DataFrame) -> DataFrame:
    """Compute each known event type's share of all known-type events from the overall counts."""
    with_known_total = totals.withColumn(
        "known", sum(col(metric) for metric in TYPE_METRICS)
    )
    return with_known_total.unpivot(
        "known", list(TYPE_METRICS), "metric", "value"
    ).select("metric", "value", try_divide("value", "known").alias("share"))


def find_peak_days(daily: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return all dates on which each metric is at its maximum, given one row per date."""
    values = daily.select("date", *(col(name).cast(AMOUNT_TYPE) for name in metrics))
    return (
        values.unpivot("date", list(metrics), "metric", "value")
        .withColumn("peak", F.max("value").over(Window.partitionBy("metric")))
        .filter(col("value") == col("peak"))
        .select("metric", "date", "value")
    )


def count_periods_led(leaders: DataFrame) -> DataFrame:
    """Count the periods in which each identified user ranked first, including ties."""
    counts = leaders.groupBy("user_id").agg(count("user_id").alias("periods_led"))
    return counts.filter(col("periods_led") > 0)


def _filter_to_max_of(
    df: DataFrame, reference_df: DataFrame, value_col: str
) -> DataFrame:
    return df.filter(col(value_col) == reference_df.select(F.max(value_col)).scalar())


def get_max_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows with the maximum value of ``value_col``, ignoring nulls."""
    return _filter_to_max_of(df, df, value_col)


def get_periods_led_by_user(leaders: DataFrame, user_id: Column | int) -> DataFrame:
    """Return the periods in which the given user ranked first."""
    return leaders.filter(col("user_id") == user_id)


def get_rows_matching_user_max(
    leaders: DataFrame, user_id: Column | int, value_col: str
) -> DataFrame:
    """Return all leaderboard rows whose ``value_col`` equals the given user's maximum."""
    return _filter_to_max_of(
        leaders, get_periods_led_by_user(leaders, user_id), value_col
    )


def top_user_subquery(df: DataFrame, value_col: str) -> Column:
    """Return a scalar subquery for the top identified user by ``value_col`` (lowest ID on ties)."""
    identified_users = df.filter(col("user_id").isNotNull())
    return (
        top_overall(identified_users, value_col, "user_id", 1)
        .select("user_id")
        .scalar()
    )


def most_frequent_leader_subquery(leaders: DataFrame) -> Column:
    """Return a scalar subquery for the user who ranked first most often (lowest ID on ties)."""
    return top_user_subquery(count_periods_led(leaders), "periods_led")


def _resolve_months(rankings: DataFrame, months: Sequence[str] | None) -> list[str]:
    if months is None:
        months = [
            row.month for row in rankings.select("month").dropna().distinct().collect()
        ]
    return sorted(set(months))


def pivot_rankings(
    rankings: DataFrame,
    dimension: str = "product_id",
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot the rankings to one row per position and one column per month, e.g. ``m_2019_10``.

    Tied values take consecutive positions in ascending order. ``months`` defaults to all
    months in ``rankings``.
    """
    months = _resolve_months(rankings, months)
    month_cols = [f"m_{month.replace('-', '_')}" for month in months]
    entries = rankings.select("month", "rank", dimension)
    return (
        with_preceding_total(entries, "month", ["rank", dimension], lit(1))
        .groupBy((col("preceding") + 1).alias("position"))
        .pivot("month", months)
        .agg(first(dimension))
        .toDF("position", *month_cols)
        .dropna(how="all", subset=month_cols)
    )


def always_ranked(
    rankings: DataFrame,
    dimension: str = "product_id",
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return the values ranked in all of ``months`` (by default, every month in ``rankings``)."""
    months = _resolve_months(rankings, months)
    return (
        rankings.groupBy(dimension)
        .agg(count_if(col("month").isin(months)).alias("months_listed"))
        .filter(col("months_listed") == max(len(months), 1))
        .select(dimension)
    )
