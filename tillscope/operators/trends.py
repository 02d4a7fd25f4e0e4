"""Daily trends: scorecards, anomaly detection and rolling active users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    sequence,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillscope.functions.metrics import count_type
from tillscope.functions.money import amount_paid
from tillscope.functions.time import date_of
from tillscope.operators.activity import events_by_day
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.schema import METRICS


def daily_scorecard(events: DataFrame) -> DataFrame:
    """Return active users, buyers, turnover, month-to-date turnover and two ratios per date.

    ``buyer_rate`` is buyers per active user, and ``week_ratio`` compares turnover with that of
    exactly seven days earlier. Undefined ratios are null.
    """
    daily = (
        filter_timestamped_events(events)
        .groupBy(date_of(), "user_id")
        .agg(count_type("purchase"), F.sum(amount_paid()).alias("spending"))
        .groupBy("date")
        .agg(
            count("user_id").alias("active_users"),
            count(when(col("num_purchases") > 0, col("user_id"))).alias("buyers"),
            F.sum("spending").alias("turnover"),
        )
    )
    month_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    weekday_window = Window.partitionBy(weekday("date")).orderBy(unix_date("date"))
    week_ago_window = weekday_window.rangeBetween(-7, -7)
    turnover = col("turnover").cast("double")
    return daily.select(
        "*",
        F.sum("turnover").over(month_window).alias("month_to_date"),
        try_divide("buyers", "active_users").alias("buyer_rate"),
        try_divide(turnover, F.max(turnover).over(week_ago_window)).alias("week_ratio"),
    )


def daily_anomalies(
    events: DataFrame, lookback_days: int = 14, min_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Find dates when a metric is ``factor`` times above (``surge``) or below (``drop``) baseline.

    The baseline is the median over the lookback days that have rows, and requires at least
    ``min_days`` of them. A date without rows is evaluated as 0, so full outages are detected too.
    """
    last_date = F.max("date").over(Window.partitionBy("metric"))
    # Replicate each day's value to its own date and every later date whose lookback includes it.
    lookback_values = (
        events_by_day(filter_timestamped_events(events))
        .unpivot("date", list(METRICS), "metric", "value")
        .withColumn("last_date", last_date)
        .withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .withColumn("date", date_add("date", "age"))
        .filter(col("date") <= col("last_date"))
    )
    value = col("value")
    baseline = col("baseline")
    is_past = col("age") > 0
    anomaly_type = when(value >= baseline * factor, "surge").when(
        value * factor <= baseline, "drop"
    )
    return (
        lookback_values.groupBy("metric", "date")
        .agg(
            F.sum(when(is_past, 0).otherwise(value)).alias("value"),
            median(when(is_past, value)).alias("baseline"),
            count_if(is_past).alias("known_days"),
        )
        .filter(
            (col("known_days") >= min_days) & (baseline > 0) & anomaly_type.isNotNull()
        )
        .select("metric", "date", "value", "baseline", anomaly_type.alias("kind"))
    )


def rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users over each rolling window, and new users, per active date.

    On any date, a user is represented by their latest active day. Each active day therefore counts
    only until the user's next one, which makes the counts additive without storing sets of users.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    days_to_next = datediff(lead("date").over(user_window), "date")
    activity_intervals = (
        filter_timestamped_events(events, "user_id")
        .select("user_id", date_of())
        .distinct()
        .select(
            "date",
            least(days_to_next, lit(max(window_days))).alias("length"),
            lag("date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("date", "length", "is_first")
        .agg(count("*").alias("users"))
    )
    age = col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("users")).otherwise(0))

    return (
        activity_intervals.withColumn(
            "age", explode(sequence(lit(0), col("length") - 1))
        )
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            *(
                count_users_if(age < days).alias(f"users_{days}d")
                for days in window_days
            ),
            count_users_if((age == 0) & col("is_first")).alias("new_users"),
            bool_or(age == 0).alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )
