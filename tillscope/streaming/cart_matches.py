"""Match purchases to their preceding cart events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.functions.time import date_of
from tillscope.operators.joins import null_safe_join
from tillscope.operators.journeys import (
    JOURNEY_KEYS,
    filter_checkout_events,
    match_carts,
)
from tillscope.operators.prepare import parse_event_time
from tillscope.sources.committed_table import Batch
from tillscope.streaming.job import (
    DatePartitionedTable,
    StreamJob,
    build_raw_schema,
    get_distinct_periods,
)
from tillscope.workspace import with_small_shuffle_partitions

_JOURNEY_KEYS_DDL = "user_session string, product_id bigint"
_STEPS_SCHEMA = f"{_JOURNEY_KEYS_DDL}, event_time timestamp_ntz, event_type string"
_MATCHES_SCHEMA = f"{_JOURNEY_KEYS_DDL}, purchase_time timestamp_ntz, cart_time timestamp_ntz, seconds_to_purchase bigint"


class CartMatches(StreamJob):
    """Match each purchase to the latest cart event for its session and product in the prior hour.

    A cart event may arrive long after its purchase, so all cart and purchase events are stored.
    Each batch recomputes matches for the affected journeys on its own and adjacent dates.
    """

    source_schema = build_raw_schema("event_time", "event_type", *JOURNEY_KEYS)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._steps = DatePartitionedTable(spark, f"{job_dir}/steps", _STEPS_SCHEMA)
        self._matches = DatePartitionedTable(
            spark, f"{job_dir}/matches", _MATCHES_SCHEMA
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return filter_checkout_events(parse_event_time(raw_df)).select("*", date_of())

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        self._steps.append(
            with_small_shuffle_partitions(self.spark, batch_df).distinct(), batch
        )
        new_steps_df = self._steps.last_written()
        # Matches can span midnight: a cart can affect the next day, and a purchase needs the prior day.
        affected_dates = {
            day + timedelta(offset)
            for day in get_distinct_periods(new_steps_df, "date")
            for offset in (0, 1)
        }
        steps_df = self._steps.on(
            affected_dates | {day - timedelta(1) for day in affected_dates}
        )
        journeys_df = new_steps_df.select(*JOURNEY_KEYS).distinct()
        affected_df = null_safe_join(
            with_small_shuffle_partitions(self.spark, steps_df),
            journeys_df,
            JOURNEY_KEYS,
        )
        matches_df = match_carts(affected_df).select("*", date_of("purchase_time"))
        purchase_keys = [*JOURNEY_KEYS, "purchase_time"]
        self._matches.upsert(
            matches_df.filter(col("date").isin(affected_dates)), purchase_keys, batch
        )

    def result(self) -> DataFrame:
        """Return the current matches, with one row per purchase."""
        return self._matches.read().drop("date", "month")
