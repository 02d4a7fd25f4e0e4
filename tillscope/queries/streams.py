"""Queries that backfill the streaming jobs from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.queries.bots import BURST_MINUTES_SQL
from tillscope.queries.common import (
    EVENTS_SQL,
    METRIC_COUNTS_SQL,
    PARSED_TIME_SQL,
    cast_amounts_to_double,
    runs_in_small_tasks,
)
from tillscope.queries.journeys import JOURNEY_STEPS_SQL
from tillscope.queries.popularity import POPULAR_PRODUCTS_BY_MONTH_SQL
from tillscope.schema import EVENT_KEY_COLUMNS
from tillscope.sources.tables import read_late_events, read_shop_events
from tillscope.streaming.burst_alerts import BurstAlerts
from tillscope.streaming.cart_matches import CartMatches
from tillscope.streaming.hourly_activity import HourlyActivity
from tillscope.streaming.inbox import backfill_job
from tillscope.streaming.late_feed import LateEventsJob
from tillscope.streaming.popular_products import PopularProductsJob
from tillscope.workspace import scratch_path


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly activity counts and turnover from the event stream."""
    job = HourlyActivity(spark, scratch_path(spark, "hourly_activity"))
    return cast_amounts_to_double(backfill_job(job, read_shop_events(spark, data_dir)))


STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, {METRIC_COUNTS_SQL}, sum(paid)::DOUBLE AS turnover
FROM {EVENTS_SQL} GROUP BY 1
"""


def stream_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each month's top 50 products from the event stream."""
    job = PopularProductsJob(spark, scratch_path(spark, "popular_products"))
    return backfill_job(job, read_shop_events(spark, data_dir))


STREAM_POPULAR_PRODUCTS_SQL = POPULAR_PRODUCTS_BY_MONTH_SQL


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each user and minute with a bot-like burst in the event stream."""
    job = BurstAlerts(spark, scratch_path(spark, "burst_alerts"))
    return backfill_job(job, read_shop_events(spark, data_dir))


STREAM_BURST_ALERTS_SQL = BURST_MINUTES_SQL


def stream_late_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late events in arrival order and count them by event date and status."""
    job = LateEventsJob(spark, scratch_path(spark, "late_feed"))
    return backfill_job(job, read_late_events(spark, data_dir).orderBy("received_at"))


STREAM_LATE_FEED_SQL = f"""
SELECT date, status, count(*) AS num_rows
FROM (
    SELECT ts::DATE AS date,
           CASE WHEN ts IS NULL THEN 'bad_time'
                WHEN received_at > ts + INTERVAL 168 HOUR THEN 'too_late'
                WHEN row_number() OVER copies = 1 THEN 'accepted' ELSE 'duplicate' END AS status
    FROM (SELECT *, {PARSED_TIME_SQL} AS ts FROM late_events)
    WINDOW copies AS (PARTITION BY {", ".join(EVENT_KEY_COLUMNS)} ORDER BY received_at)
)
GROUP BY date, status
"""


@runs_in_small_tasks
def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed purchase to its preceding cart event and compute the time to purchase."""
    job = CartMatches(spark, scratch_path(spark, "cart_matches"))
    return backfill_job(job, read_shop_events(spark, data_dir))


STREAM_CART_TO_PURCHASE_SQL = f"""
WITH steps AS {JOURNEY_STEPS_SQL}
SELECT p.user_session, p.product_id, p.ts AS purchase_time, max(c.ts) AS cart_time,
       epoch(p.ts - max(c.ts))::BIGINT AS seconds_to_purchase
FROM (FROM steps WHERE event_type = 'purchase') p
LEFT JOIN (FROM steps WHERE event_type = 'cart') c
  ON c.user_session = p.user_session AND c.product_id = p.product_id
 AND c.ts BETWEEN p.ts - INTERVAL 1 HOUR AND p.ts
GROUP BY 1, 2, 3
"""
