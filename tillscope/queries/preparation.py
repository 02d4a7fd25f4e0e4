"""Queries that union, parse and profile the raw event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.functions.time import date_of, month_of
from tillscope.operators import prepare, quality
from tillscope.queries.common import EVENTS_SQL, cast_amounts_to_double
from tillscope.schema import REPORT_COLUMNS
from tillscope.sources.tables import (
    read_in_small_splits,
    load_events,
    read_late_events,
    read_shop_events,
)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw monthly exports and late events, labelling each row with its batch."""
    exports_df = read_shop_events(spark, data_dir).withColumnRenamed(
        "log_file", "batch"
    )
    late_df = (
        read_late_events(spark, data_dir)
        .withColumn("batch", lit("late"))
        .drop("received_at")
    )
    return prepare.union_batches([exports_df, late_df]).select("batch", *REPORT_COLUMNS)


UNION_BATCHES_SQL = f"""
SELECT log_file AS batch, {", ".join(REPORT_COLUMNS)} FROM shop_events
UNION ALL
SELECT 'late', {", ".join(REPORT_COLUMNS)} FROM late_events
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw time string with its parsed timestamp, date and month."""
    raw_df = read_shop_events(spark, data_dir).withColumn("raw_time", col("event_time"))
    return prepare.parse_event_time(raw_df).select(
        "raw_time",
        "event_time",
        date_of(),
        month_of(),
        "event_type",
        "product_id",
        "user_id",
    )


PARSE_EVENT_TIME_SQL = f"""
SELECT event_time AS raw_time, ts AS event_time, date, month, event_type, product_id, user_id
FROM {EVENTS_SQL}
"""


def register_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the prepared events as the ``shop_log`` view and profile its event types."""
    prepare.register_events(load_events(spark, data_dir), "shop_log")
    return cast_amounts_to_double(prepare.profile_event_types(spark, "shop_log"))


REGISTER_EVENTS_SQL = f"""
SELECT event_type, count(*) AS num_rows, count(DISTINCT user_id) AS num_users,
       min(ts) AS first_time, max(ts) AS last_time, max(amount)::DOUBLE AS max_price
FROM {EVENTS_SQL} GROUP BY event_type
"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts and turnover before and after deduplication."""
    return cast_amounts_to_double(
        quality.duplicate_audit(read_in_small_splits(read_shop_events, spark, data_dir))
    )


DUPLICATE_AUDIT_SQL = f"""
SELECT month, sum(copies)::BIGINT AS num_rows, count(*) AS distinct_rows,
       max(copies) AS max_copies, sum(paid * copies)::DOUBLE AS turnover,
       sum(paid)::DOUBLE AS distinct_turnover
FROM (SELECT * EXCLUDE (log_file), count(*) AS copies FROM {EVENTS_SQL} GROUP BY ALL)
GROUP BY month
"""
