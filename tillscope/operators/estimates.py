"""Approximate aggregations using bounded-size sketches that are built per task and merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from tillscope.functions.metrics import is_event_type
from tillscope.functions.time import date_of, month_of, month_start
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.operators.revenue import user_spending_by_month

_USER_GROUPS = ("users", "buyers")


def _merge_salt() -> Column:
    """Return a salt for two-stage merging, so a period's sketches don't all go to one task."""
    return (spark_partition_id() % 256).alias("lane")


def build_daily_user_sketches(events: DataFrame, precision: int = 15) -> DataFrame:
    """Build HyperLogLog sketches of ``users`` and ``buyers`` for each date.

    A sketch takes at most ``2 ** precision`` bytes; the default has a standard error of 0.6%.
    Sketches from later batches can be appended as new rows, even for existing dates.
    """
    buyer_id = when(is_event_type("purchase"), col("user_id"))
    return (
        filter_timestamped_events(events, "user_id")
        .groupBy(date_of(), _merge_salt())
        .agg(
            hll_sketch_agg("user_id", precision).alias("users"),
            hll_sketch_agg(buyer_id, precision).alias("buyers"),
        )
        .groupBy("date")
        .agg(*(hll_union_agg(name).alias(name) for name in _USER_GROUPS))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and buyers per day, per month and overall from daily sketches."""
    periods = {
        "day": col("date").cast("string"),
        "month": month_of("date"),
        "total": lit("all"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(_USER_GROUPS, list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _USER_GROUPS
            )
        )
    )


def approx_spending_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of monthly spending among identified buyers.

    Each result is an actual buyer's monthly total, with a relative rank error of at most
    ``rank_error``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        user_spending_by_month(filter_timestamped_events(events, "user_id", "price"))
        .groupBy("month")
        .agg(
            count("*").alias("buyers"),
            percentile_approx("spending", quantiles, math.ceil(1 / rank_error)).alias(
                "values"
            ),
        )
        .select("month", "buyers", posexplode("values").alias("index", "spending"))
        .withColumn("percentile", get(lit(list(percentiles)), "index").cast("long"))
        .select("month", "percentile", "buyers", "spending")
    )


def approx_most_viewed(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products with at least ``min_share`` of a month's views using a frequent-items sketch.

    ``views`` is accurate to within ``max_error`` times the month's views. There are no false
    negatives, and no product with a share below ``min_share - 2 * max_error`` is returned. Only
    sketches are shuffled, so the cost doesn't depend on the size of the catalogue.
    """
    max_items = math.ceil(1 / (min_share - 2 * max_error))
    # The sketch's error bound is 3.5 * total views / number of counters.
    num_counters = math.ceil(3.5 / max_error)
    sketch = expr(f"approx_top_k_accumulate(product_id, {num_counters})")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    )
    return (
        filter_timestamped_events(events, "product_id")
        .filter(is_event_type("view"))
        .groupBy(month_start(), _merge_salt())
        .agg(sketch.alias("sketch"), count("*").alias("views"))
        .groupBy("month")
        .agg(top_items.alias("top"), F.sum("views").alias("month_views"))
        .select(
            month_of("month"), inline("top").alias("product_id", "views"), "month_views"
        )
        .filter(col("views") >= (min_share - max_error) * col("month_views"))
    )
