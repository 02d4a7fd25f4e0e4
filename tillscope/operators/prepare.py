"""Transform raw batches into the prepared event log used by all analyses."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tillscope.functions.columns import all_not_null
from tillscope.functions.metrics import is_event_type
from tillscope.functions.money import to_price
from tillscope.functions.time import parse_time

_EVENT_TYPE_PROFILE_SQL = """
SELECT event_type,
       count(*) AS num_rows,
       count(DISTINCT user_id) AS num_users,
       min(event_time) AS first_time,
       max(event_time) AS last_time,
       max(price) AS max_price
FROM IDENTIFIER(:log)
GROUP BY event_type
"""


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def parse_event_time(raw_events: DataFrame) -> DataFrame:
    """Parse ``event_time`` from string to timestamp. Unparseable values become null."""
    return raw_events.withColumn("event_time", parse_time("event_time"))


def prepare_events(raw_events: DataFrame) -> DataFrame:
    """Parse timestamps and convert prices to exact cent precision. No rows are dropped."""
    return parse_event_time(raw_events).withColumn("price", to_price("price"))


def purchases(events: DataFrame) -> DataFrame:
    """Return only the purchase events."""
    return events.filter(is_event_type("purchase"))


def filter_timestamped_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return events whose timestamp and required columns are all non-null."""
    # The single-element explode blocks predicate pushdown. Without it, the optimizer would inline
    # the timestamp parsing into the filter and parse every row twice.
    parsed_time = explode(array("event_time"))
    return (
        events.filter(all_not_null(required_columns))
        .withColumn("event_time", parsed_time)
        .filter(col("event_time").isNotNull())
    )


def register_events(events: DataFrame, view_name: str = "shop_log") -> None:
    """Register the prepared log as a temporary SQL view."""
    events.createOrReplaceTempView(view_name)


def profile_event_types(spark: SparkSession, view_name: str = "shop_log") -> DataFrame:
    """Return row and user counts, time range and max price per event type of a registered log."""
    return spark.sql(_EVENT_TYPE_PROFILE_SQL, args={"log": view_name})
