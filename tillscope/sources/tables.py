"""Readers for the shop's Parquet tables, using explicit schemas.

A warehouse table's path can be passed in place of a data directory, in which case its valid
events are used as the event log.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.operators.prepare import prepare_events
from tillscope.schema import (
    EVENT_KEY_COLUMNS,
    LATE_EVENTS_SCHEMA,
    PRICE_TYPE,
    SHOP_EVENTS_SCHEMA,
)
from tillscope.session import rebind_to_session, build_small_task_session
from tillscope.sources.committed_table import CommittedTable
from tillscope.sources.filesystem import Location

SHOP_EVENTS_FILE = "shop_events.parquet"
_WAREHOUSE_SCHEMA = f"""
    event_time timestamp_ntz, event_type string, product_id bigint, category_id bigint,
    category_code string, brand string, price {PRICE_TYPE.simpleString()}, user_id bigint,
    user_session string, line string, status string, file_name string, area string, month string
"""


def open_warehouse_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open the target table for log ingestion. Its ``area`` is ``events`` or ``quarantine``."""
    return CommittedTable(
        spark, path, _WAREHOUSE_SCHEMA, ["file_name", "area", "month"]
    )


def _read_warehouse_events(spark: SparkSession, path: str) -> DataFrame | None:
    if not CommittedTable.exists_at(Location(spark, path)):
        return None
    events_df = open_warehouse_table(spark, path).read().filter(col("area") == "events")
    return events_df.select(*EVENT_KEY_COLUMNS, col("file_name").alias("log_file"))


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SHOP_EVENTS_SCHEMA).parquet(
        f"{data_dir}/{SHOP_EVENTS_FILE}"
    )


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw monthly exports, with string timestamps and unrounded prices."""
    if (warehouse_df := _read_warehouse_events(spark, data_dir)) is not None:
        return warehouse_df.to(SHOP_EVENTS_SCHEMA)
    return _read_exports(spark, data_dir)


def read_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events from the shop's retry queue, with their arrival times."""
    return spark.read.schema(LATE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/late_events.parquet"
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log, prepared for analysis."""
    if (warehouse_df := _read_warehouse_events(spark, data_dir)) is not None:
        return warehouse_df
    return prepare_events(_read_exports(spark, data_dir))


def load_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared event log with any extra source columns, for ad hoc SQL queries."""
    if (warehouse_df := _read_warehouse_events(spark, data_dir)) is not None:
        return warehouse_df
    return prepare_events(spark.read.parquet(f"{data_dir}/{SHOP_EVENTS_FILE}"))


def read_in_small_splits(
    read_fn: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    """Run ``read_fn`` with small input splits, for jobs whose tasks buffer input in memory."""
    return rebind_to_session(spark, read_fn(build_small_task_session(spark), data_dir))
