"""Forecast daily turnover per category.

A single category's time series is too noisy to show weekly seasonality, so the forecast is
top-down: the shop's median turnover for the weekday, times the category's share of turnover.
The median is robust to promotions and outages in the history.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillscope.functions.time import date_of
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.workspace import materialize


def _explode_date_range(start: Column | date, end: date) -> Column:
    return explode(sequence(lit(start), lit(end))).alias("date")


def _compute_weekday_medians(
    history: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Compute median shop turnover per weekday, zero-filling missing dates after the first sale."""
    daily_totals = history.groupBy("date").agg(F.sum("amount").alias("amount"))
    first_day = greatest(F.min("date"), lit(start)).alias("first_day")
    calendar = history.agg(first_day).select(
        _explode_date_range(col("first_day"), cutoff - timedelta(1))
    )
    return (
        calendar.join(daily_totals, "date", "left")
        .groupBy(weekday("date").alias("weekday"))
        .agg(median(zeroifnull("amount")).alias("level"))
    )


def _compute_category_shares(history: DataFrame, start: date) -> DataFrame:
    recent_turnover = F.sum(when(col("date") >= start, col("amount")))
    share = try_divide("recent", history.select(recent_turnover).scalar())
    category_totals = history.groupBy("category_code").agg(
        recent_turnover.alias("recent")
    )
    return category_totals.select("category_code", zeroifnull(share).alias("share"))


def forecast_turnover(
    events: DataFrame, cutoff: date, horizon_days: int = 30, lookback_weeks: int = 8
) -> DataFrame:
    """Return ``forecast`` and ``actual`` turnover per category and date, starting at ``cutoff``.

    Every category with a purchase before ``cutoff`` gets a row for every date. Medians and shares
    come from the last ``lookback_weeks``, so that they track seasonal and assortment changes.
    """
    daily_turnover = materialize(
        purchases(filter_timestamped_events(events, "category_code"))
        .groupBy("category_code", date_of())
        .agg(F.sum("price").alias("actual"))
    )
    amount = greatest(col("actual").cast("double"), lit(0.0))
    history = daily_turnover.filter(col("date") < cutoff).withColumn("amount", amount)
    start = cutoff - timedelta(weeks=lookback_weeks)
    return (
        _compute_category_shares(history, start)
        .select("*", _explode_date_range(cutoff, cutoff + timedelta(horizon_days - 1)))
        .withColumn("weekday", weekday("date"))
        .join(
            broadcast(_compute_weekday_medians(history, start, cutoff)),
            "weekday",
            "left",
        )  # 7 rows
        .join(daily_turnover, ["category_code", "date"], "left")
        .select(
            "category_code",
            "date",
            zeroifnull("actual").alias("actual"),
            (col("share") * zeroifnull("level")).alias("forecast"),
        )
    )
