"""Alerts for minutes in which a user's event rate suggests bot activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.functions.metrics import is_event_type, sum_columns
from tillscope.functions.time import MINUTE, date_of, floor_time
from tillscope.operators.bots import BURST_EVENTS
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import parse_event_time, filter_timestamped_events
from tillscope.sources.committed_table import Batch
from tillscope.streaming.job import (
    DatePartitionedTable,
    StreamJob,
    build_raw_schema,
    get_distinct_periods,
)

_SCHEMA = "user_id bigint, minute_start timestamp_ntz, num_events bigint, num_purchases bigint"
_KEYS = ["user_id", "minute_start"]
_COUNTS = ["num_events", "num_purchases"]


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*counts_df.drop(*_COUNTS).columns).agg(
        *sum_columns(_COUNTS)
    )


class BurstAlerts(StreamJob):
    """Maintain one alert per user and minute with at least ``burst_threshold`` events.

    A late event can push any earlier minute over the threshold, and there are nearly as many
    user-minutes as events. Each batch therefore appends its partial counts to a table, then
    re-aggregates only the affected user-minutes.
    """

    source_schema = build_raw_schema("event_time", "event_type", "user_id")

    def __init__(
        self, spark: SparkSession, job_dir: str, burst_threshold: int = BURST_EVENTS
    ):
        super().__init__(spark, job_dir)
        self._burst_events = burst_threshold
        self._counts = DatePartitionedTable(
            spark, f"{job_dir}/counts", _SCHEMA, fold=_sum_counts
        )
        self._alerts = DatePartitionedTable(spark, f"{job_dir}/alerts", _SCHEMA)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return filter_timestamped_events(
            parse_event_time(raw_df), "user_id", "event_type"
        ).select(
            "user_id",
            floor_time("event_time", MINUTE).alias("minute_start"),
            date_of(),
            lit(1).alias("num_events"),
            is_event_type("purchase").cast("int").alias("num_purchases"),
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self._counts.append(_sum_counts(batch_df), batch)
        new_counts_df = self._counts.last_written()
        stored_counts_df = self._counts.on(get_distinct_periods(new_counts_df, "date"))
        affected_df = null_safe_join(
            stored_counts_df, new_counts_df.select(*_KEYS), _KEYS, "left_semi"
        )
        bursts_df = _sum_counts(affected_df).filter(
            col("num_events") >= self._burst_events
        )
        self._alerts.upsert(bursts_df, _KEYS, batch)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("date", "month")
