"""Fast approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import estimates
from tillscope.queries.common import cast_amounts_to_double
from tillscope.sources.tables import load_events
from tillscope.workspace import materialize


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and buyers per day, month and overall from stored daily sketches."""
    daily_sketches = materialize(
        estimates.build_daily_user_sketches(load_events(spark, data_dir))
    )
    return estimates.estimate_active_users(daily_sketches)


def approx_spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of per-buyer spending for each month."""
    return cast_amounts_to_double(
        estimates.approx_spending_quantiles(load_events(spark, data_dir))
    )


def approx_most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter products (at least 0.5% of a month's views) with estimated counts."""
    return estimates.approx_most_viewed(load_events(spark, data_dir))
