"""Predict which of a month's users will return in the next month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    month,
    months_between,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillscope.functions.time import DAY, HOUR, month_start, time_slot, to_seconds
from tillscope.models.classifier import score_with_classifier, train_classifier
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.workspace import materialize

FEATURES = (
    "days_away",
    "log_days_away",
    "log_active_days",
    "log_days_last_month",
    "log_days_last_quarter",
)
# Hours above this multiple of the month's median hourly user count are treated as faulty imports.
SPIKE_FACTOR = 100
# Cap on days since the last visit, as no training example exceeds it.
MAX_DAYS_AWAY = 31


def _aggregate_user_hours(events: DataFrame) -> DataFrame:
    """Return the ``last`` event time per user and hour, with a shop-wide ``spike`` flag."""
    user_hours = materialize(
        filter_timestamped_events(events, "user_id")
        .groupBy("user_id", month_start(), time_slot(to_seconds(), HOUR))
        .agg(F.max("event_time").alias("last"))
    )
    is_spike = col("count") > SPIKE_FACTOR * median("count").over(
        Window.partitionBy("month")
    )
    spike_flags = (
        user_hours.groupBy("month", "slot")
        .count()
        .select("slot", is_spike.alias("spike"))
    )
    return null_safe_join(
        user_hours, broadcast(spike_flags), ["slot"]
    )  # 24 rows per calendar day


def build_user_month_features(events: DataFrame) -> DataFrame:
    """Build month-end features and the ``returned`` flag for each user and month with events.

    Events in a spike carry an import timestamp rather than a visit time, so they are excluded from
    the features and from ``visited`` and ``visited_again``, which are used for training. A user
    seen only in spikes so far is treated as a new user at that timestamp.
    """
    visit_time = when(~col("spike"), col("last"))
    active_day_bitmask = bit_or(F.pow(2, dayofmonth(visit_time)).cast("long"))
    user_months = (
        _aggregate_user_hours(events)
        .groupBy("user_id", "month")
        .agg(
            F.max(visit_time).alias("last_visit"),
            F.max("last").alias("last_row"),
            zeroifnull(bit_count(active_day_bitmask)).alias("days"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(
        year("month") * 12 + month("month")
    )

    def count_active_days(start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum("days").over(user_window.rangeBetween(start_offset, end_offset))
        )

    last_visit = F.max("last_visit").over(user_window)
    last_seen = to_seconds(coalesce(last_visit, "last_row")) / DAY
    recency_days = least(
        unix_date(add_months("month", 1)) - last_seen, lit(MAX_DAYS_AWAY)
    )
    active_days = when(last_visit.isNull(), 1).otherwise(greatest("days", lit(0.5)))
    return user_months.select(
        "user_id",
        "month",
        (count("*").over(user_window.rangeBetween(1, 1)) > 0).alias("returned"),
        (col("days") > 0).alias("visited"),
        (count_active_days(1, 1) > 0).alias("visited_again"),
        recency_days.alias("days_away"),
        log1p(recency_days).alias("log_days_away"),
        log(active_days).alias("log_active_days"),
        log1p(count_active_days(-1, -1)).alias("log_days_last_month"),
        log1p(count_active_days(-3, -1)).alias("log_days_last_quarter"),
    )


def predict_returning_users(
    events: DataFrame, cutoff: date, model_path: str, training_months: int = 2
) -> DataFrame:
    """Score the users seen in the month before ``cutoff``, which must be the first of a month.

    The model is trained on the latest months with labels known by ``cutoff``, and then saved.
    """
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    age_months = months_between(lit(cutoff), "month")
    examples = materialize(
        build_user_month_features(events).filter(
            age_months.between(1, 1 + training_months)
        )
    )
    train_classifier(
        examples.filter((age_months > 1) & examples.visited),
        FEATURES,
        "visited_again",
        model_path,
    )
    scored = score_with_classifier(examples.filter(age_months == 1), model_path)
    return scored.select("user_id", "returned", "score")
