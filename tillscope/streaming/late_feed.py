"""Validate and deduplicate late-arriving events from the shop's retry queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, make_dt_interval, when

from tillscope.functions.time import date_of, parse_time
from tillscope.operators.quality import mark_new_events
from tillscope.schema import EVENT_KEY_COLUMNS, LATE_EVENTS_SCHEMA
from tillscope.sources.committed_table import Batch, AutoCompactingTable
from tillscope.streaming.job import (
    DatePartitionedTable,
    StreamJob,
    get_distinct_periods,
)
from tillscope.workspace import Workspace

_LATE_EVENTS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in LATE_EVENTS_SCHEMA
)


def _build_duplicate_records(events_df: DataFrame) -> DataFrame:
    return events_df.select(
        col("last_received_at").alias("received_at"),
        *EVENT_KEY_COLUMNS,
        "date",
        lit("duplicate").alias("status"),
        (col("copies") - col("is_new").cast("int")).alias("copies"),
    ).filter(col("copies") > 0)


class LateEventsJob(StreamJob):
    """Deduplicates events and quarantines rejected rows with the rejection reason.

    A row is ``bad_time`` if its event time cannot be parsed, and ``too_late`` if it was received
    more than ``max_delay_hours`` after its event time. Among the remaining rows, the first
    occurrence of each event is ``accepted`` and the rest are ``duplicate``. Rows are checked
    against the accepted events for the same event date, so duplicates are detected however far
    apart they arrive.
    """

    source_schema = LATE_EVENTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 168):
        super().__init__(spark, folder)
        self._max_delay_hours = max_delay_hours
        self._accepted = DatePartitionedTable(
            spark, f"{folder}/accepted", _LATE_EVENTS_DDL
        )
        self._quarantine = AutoCompactingTable(
            spark,
            f"{folder}/quarantine",
            f"{_LATE_EVENTS_DDL}, date date, status string, copies bigint",
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        event_time = col("time")
        max_delay = make_dt_interval(hours=lit(self._max_delay_hours))
        reject_reason = when(event_time.isNull(), "bad_time").when(
            col("received_at") - event_time > max_delay, "too_late"
        )
        parsed_df = raw_df.withColumn("time", parse_time("event_time"))
        return parsed_df.select(
            *LATE_EVENTS_SCHEMA.fieldNames(),
            date_of(event_time),
            reject_reason.alias("status"),
        )

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._accepted.has_applied(batch):
            return
        valid_df = (
            batch_df.filter(isnull("status"))
            .groupBy(*EVENT_KEY_COLUMNS, "date")
            .agg(
                F.min("received_at").alias("received_at"),
                F.max("received_at").alias("last_received_at"),
                count("*").alias("copies"),
            )
        )
        invalid_df = batch_df.dropna(subset="status").withColumn("copies", lit(1))
        with Workspace(self.spark, "late-feed") as workspace:
            valid_df = workspace.save(valid_df)
            existing_df = self._accepted.on(get_distinct_periods(valid_df, "date"))
            events_df = workspace.save(mark_new_events(valid_df, existing_df))
            # Commit accepted events last, so that a replay after a partial failure does not
            # flag this batch's own rows as duplicates.
            self._quarantine.append(
                invalid_df.unionByName(_build_duplicate_records(events_df)), batch
            )
            self._accepted.append(events_df.filter("is_new"), batch)

    def accepted(self) -> DataFrame:
        """Return the accepted events with their original values."""
        return self._accepted.read().drop("month")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, with the rejection reason in ``status``.

        Duplicates of an event within a batch are aggregated into one row, with the latest
        ``received_at`` and the duplicate count in ``copies``.
        """
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Return row counts by event date and status."""
        accepted_df = self.accepted().withColumns(
            {"status": lit("accepted"), "copies": lit(1)}
        )
        combined_df = accepted_df.unionByName(self.quarantine())
        return combined_df.groupBy("date", "status").agg(
            F.sum("copies").alias("num_rows")
        )
