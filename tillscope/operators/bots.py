"""Bot detection.

A single bot can generate a large share of the log. To limit skew, events are aggregated per
second or minute before sorting, so each user-day has at most one row per second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillscope.functions.columns import all_not_null
from tillscope.functions.metrics import (
    count_type,
    is_event_type,
    metric_counts,
    sum_columns,
)
from tillscope.functions.time import DAY, HOUR, MINUTE, date_of, time_slot, to_seconds
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.operators.ranking import top_with_ties
from tillscope.schema import METRICS
from tillscope.workspace import materialize_in_small_tasks, materialize

# Users who reach this many events in one clock minute are treated as bots.
BURST_EVENTS = 30

# Cadence uses only the gaps within a visit and requires a minimum number of them.
_CADENCE_MAX_GAP = 30 * MINUTE
_CADENCE_MIN_GAPS = 20


def _seconds_since_previous_activity() -> Column:
    """Return the seconds since the user's previous active second on the same date."""
    user_day_window = Window.partitionBy("user_id", "date").orderBy("second")
    return col("second") - lag("second").over(user_day_window)


def leader_bot_check(events: DataFrame) -> DataFrame:
    """Compute bot indicators for each day's most active users.

    Daily indicators are the event rate, the number of active clock hours and the longest pause.
    Lifetime indicators are the number of active days and total purchases across the whole log.
    """
    keys = ["date", "user_id"]
    user_days = materialize(
        filter_timestamped_events(events, "user_id", "event_type")
        .groupBy(date_of(), "user_id")
        .agg(count("*").alias("num_events"), count_type("purchase"))
    )
    leaders = materialize(
        top_with_ties(user_days, "date", "num_events", 1).select(*keys, "num_events")
    )

    def filter_to_leaders(df: DataFrame) -> DataFrame:
        return null_safe_join(df, leaders.select("user_id"), ["user_id"], "left_semi")

    lifetime_stats = (
        filter_to_leaders(user_days)
        .groupBy("user_id")
        .agg(
            count("*").alias("days_seen"),
            F.sum("num_purchases").alias("total_purchases"),
        )
    )
    active_seconds = filter_timestamped_events(
        filter_to_leaders(events), "event_type"
    ).select(date_of(), "user_id", to_seconds())
    daily_stats = (
        null_safe_join(active_seconds, leaders, keys)
        .distinct()
        .withColumn("pause", _seconds_since_previous_activity())
        .groupBy(*keys, "num_events")
        .agg(
            count_distinct(time_slot("second", HOUR)).alias("active_hours"),
            F.max("pause").alias("pause"),
        )
    )
    same_second_pause = when(col("num_events") > 1, 0)
    return daily_stats.join(lifetime_stats, "user_id").select(
        *keys,
        "num_events",
        (col("num_events") / (DAY // MINUTE)).alias("events_per_minute"),
        "active_hours",
        coalesce("pause", same_second_pause).alias("longest_pause_seconds"),
        "days_seen",
        "total_purchases",
    )


def activity_without_bots(
    events: DataFrame, burst_events: int = BURST_EVENTS
) -> DataFrame:
    """Compute daily metrics, excluding users who ever reached ``burst_events`` in a clock minute.

    ``bot_events`` and ``bot_users`` count the events and users excluded on each date.
    """
    events_per_minute = when(
        all_not_null(["user_id", "slot"]), col("num_events")
    ).otherwise(0)
    is_bot = col("is_bot")
    return (
        events.select("*", to_seconds())
        .groupBy("user_id", date_of(), time_slot("second", MINUTE))
        .agg(*metric_counts())
        .groupBy("user_id", "date")
        .agg(*sum_columns(METRICS), F.max(events_per_minute).alias("peak"))
        .withColumn(
            "is_bot", F.max("peak").over(Window.partitionBy("user_id")) >= burst_events
        )
        .groupBy("date")
        .agg(
            *(F.sum(when(is_bot, 0).otherwise(col(m))).alias(m) for m in METRICS),
            F.sum(when(is_bot, col("num_events")).otherwise(0)).alias("bot_events"),
            count_if(is_bot).alias("bot_users"),
        )
    )


def _compute_timing_features(events: DataFrame) -> DataFrame:
    """Compute each user's peak events per minute, peak active hours per day and pause variation."""
    moment_cols = ["pauses", "pause_sum", "pause_squares"]
    pause = when(col("pause") <= _CADENCE_MAX_GAP, col("pause"))
    is_same_hour = col("pause") <= pmod("second", lit(HOUR))
    user_stats = (
        filter_timestamped_events(events, "user_id")
        .groupBy("user_id", date_of(), to_seconds())
        .count()
        .withColumn("pause", _seconds_since_previous_activity())
        .groupBy("user_id", "date", time_slot("second", MINUTE))
        .agg(
            F.sum("count").alias("count"),
            F.sum(when(is_same_hour, 0).otherwise(1)).alias("hours"),
            count(pause).alias("pauses"),
            F.sum(pause).alias("pause_sum"),
            F.sum(pause * pause).alias("pause_squares"),
        )
        .groupBy("user_id", "date")
        .agg(
            F.max("count").alias("peak_per_minute"),
            *sum_columns(["hours", *moment_cols]),
        )
        .groupBy("user_id")
        .agg(
            F.max("peak_per_minute").alias("peak_per_minute"),
            F.max("hours").alias("peak_hours_per_day"),
            *sum_columns(moment_cols),
        )
    )
    mean = try_divide("pause_sum", "pauses")
    stddev = sqrt(greatest(try_divide("pause_squares", "pauses") - mean * mean, lit(0)))
    coeff_of_variation = when(col("pauses") >= _CADENCE_MIN_GAPS, stddev / mean)
    return user_stats.withColumn("pause_variation", coeff_of_variation).drop(
        *moment_cols
    )


def _compute_behaviour_features(events: DataFrame) -> DataFrame:
    browsing_features = (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            count("*").alias("num_rows"),
            bool_or(is_event_type("cart", "purchase")).alias("wanted"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            (count("product_id") / (1 + count_if("wanted"))).alias(
                "products_per_choice"
            ),
        )
    )
    return browsing_features.join(_compute_timing_features(events), "user_id", "left")


def bot_scores(events: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Assign each user an anomaly score from 0 to 1, relative to other users' behaviour.

    Four signals are combined so that rate-limited crawlers are still detected:

    - ``pace``: peak events per minute;
    - ``stamina``: peak active clock hours per day;
    - ``rhythm``: low variation in pause length;
    - ``sweep``: products viewed per product carted or bought.

    Each signal's excess over the median is scaled by the distance from the median to the 90th
    percentile, which assumes that fewer than 10% of users are bots. When the Euclidean norm of
    the scaled excesses reaches ``tolerance``, the score reaches 0.5 and the user is flagged as
    ``suspected``. ``reason`` names the signal with the largest excess.
    """
    user_features = materialize_in_small_tasks(_compute_behaviour_features, events)
    signals = {
        "pace": log(coalesce("peak_per_minute", lit(1))),
        "stamina": zeroifnull("peak_hours_per_day") / 8,
        "rhythm": -log(least(col("pause_variation") + 0.05, lit(1))),
        "sweep": log1p("products_per_choice"),
    }
    baselines = user_features.select(
        *(percentile_approx(s, [0.5, 0.9]) for s in signals.values())
    ).first()

    def compute_excess(signal: Column, baseline: list[float] | None) -> Column:
        median, p90 = baseline or (0.0, 0.0)
        # Floor the scale at four hours or a factor of 1.6, in case users are very similar.
        return greatest(signal - median, lit(0.0)) / max(p90 - median, 0.5)

    excesses = {
        name: compute_excess(signal, baseline)
        for (name, signal), baseline in zip(signals.items(), baselines)
    }
    squared_distance = sum(col(name) ** 2 for name in signals)
    top_signal = coalesce(
        *(when(col(name) == greatest(*signals), name) for name in signals)
    )
    return (
        user_features.withColumns(excesses)
        .withColumn("score", squared_distance / (squared_distance + tolerance**2))
        .withColumn("suspected", col("score") >= 0.5)
        .withColumn("reason", when(col("suspected"), top_signal))
        .drop(*signals)
    )
