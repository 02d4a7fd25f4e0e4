"""Hourly activity and turnover, for monitoring traffic spikes and outages in real time."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.time import HOUR, floor_time
from tillscope.operators.activity import aggregate_activity_and_turnover
from tillscope.operators.joins import upsert
from tillscope.operators.prepare import prepare_events
from tillscope.schema import AMOUNT_TYPE, METRICS_DDL
from tillscope.sources.committed_table import Batch, CommittedTable
from tillscope.streaming.job import AggregatingJob, build_raw_schema

_SCHEMA = (
    f"hour_start timestamp_ntz, {METRICS_DDL}, turnover {AMOUNT_TYPE.simpleString()}"
)


class HourlyActivity(AggregatingJob):
    """Maintain one aggregate row per hour. The state is as small as the result: 24 rows a day."""

    source_schema = build_raw_schema("event_time", "event_type", "price")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._hours = CommittedTable(spark, f"{job_dir}/hours", _SCHEMA)

    def state_partitions(self) -> int:
        return 4

    def changes(self, raw_df: DataFrame) -> DataFrame:
        hour_start = floor_time("event_time", HOUR).alias("hour_start")
        return aggregate_activity_and_turnover(prepare_events(raw_df), hour_start)

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self._hours.replace(upsert(self._hours.read(), batch_df, ["hour_start"]), batch)

    def result(self) -> DataFrame:
        return self._hours.read()
