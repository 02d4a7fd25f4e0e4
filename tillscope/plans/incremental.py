"""Summary tables that are updated incrementally, without reprocessing earlier exports."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
)

from tillscope.functions.metrics import count_type, sum_columns
from tillscope.functions.money import amount_paid
from tillscope.functions.time import date_of
from tillscope.operators.activity import aggregate_activity_and_turnover
from tillscope.schema import AMOUNT_TYPE, METRICS, METRICS_DDL
from tillscope.sources.committed_table import Batch, AutoCompactingTable
from tillscope.workspace import Workspace


class IncrementalSummary(ABC):
    """A stored summary into which named batches are merged exactly once, in any order.

    The new data and the batch name are committed atomically, so a run that is interrupted at
    any point can be safely retried.
    """

    schema: str

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = AutoCompactingTable(
            spark, table_dir, self.schema, fold=self._combine
        )

    @abstractmethod
    def _summarize(self, events: DataFrame) -> DataFrame:
        """Aggregate events per ``log_file``, returning that column and the table's columns."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge stored and new partial aggregates into one row per key."""

    def _store(self, updates: DataFrame, batch: Batch) -> None:
        """Commit one batch's updates. By default this rewrites the whole summary."""
        self._table.replace(
            self._combine(self._table.read().unionByName(updates)), batch
        )

    def merge(self, batch_name: str, events: DataFrame) -> bool:
        """Merge a batch of prepared events and return whether the summary changed."""
        if self._table.has_applied(Batch(batch_name)):
            return False
        return bool(self.catch_up(events.withColumn("log_file", lit(batch_name))))

    def catch_up(self, events: DataFrame) -> list[str]:
        """Merge each pending ``log_file`` of a prepared log, and return the merged batch names.

        Pending batches are aggregated in a single pass, then committed sequentially.
        """
        pending_events = events.filter(~col("log_file").isin(self._table.sources()))
        with Workspace(events.sparkSession, "batches") as workspace:
            summaries = workspace.save(
                self._summarize(pending_events).sortWithinPartitions("log_file")
            )
            batch_names = sorted(
                name for (name,) in summaries.select("log_file").distinct().collect()
            )
            for name in batch_names:
                updates = summaries.filter(col("log_file") == name).drop("log_file")
                self._store(updates, Batch(name))
        return batch_names

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._table.read()


class DailyReport(IncrementalSummary):
    """The five metrics and turnover per date. Late-arriving rows count towards their event date."""

    schema = f"date date, {METRICS_DDL}, turnover {AMOUNT_TYPE.simpleString()}"

    def _summarize(self, events: DataFrame) -> DataFrame:
        return aggregate_activity_and_turnover(events, "log_file", date_of())

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("date").agg(*sum_columns([*METRICS, "turnover"]))


class UserTotals(IncrementalSummary):
    """Each user's lifetime activity and spending.

    Distinct day counts are not additive because batches overlap. Each row therefore stores the
    user's active dates, bounded at one entry per calendar day regardless of event volume.

    A batch affects only a small fraction of users, so it appends one row per affected user: a
    delta for an existing user or the first row of a new one. A user's rows are merged during
    segment compaction, and the few that remain are merged on read.
    """

    schema = f"""
        user_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, dates array<date>,
        num_events bigint, num_purchases bigint, spending {AMOUNT_TYPE.simpleString()}
    """

    def _summarize(self, events: DataFrame) -> DataFrame:
        user_days = events.groupBy("log_file", "user_id", date_of()).agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("event_type").alias("num_events"),
            count_type("purchase"),
            F.sum(amount_paid()).alias("spending"),
        )
        return user_days.withColumn("dates", array_compact(array("date"))).drop("date")

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            array_distinct(flatten(collect_list("dates"))).alias("dates"),
            *sum_columns(["num_events", "num_purchases", "spending"]),
        )

    def _store(self, updates: DataFrame, batch: Batch) -> None:
        self._table.append(self._combine(updates), batch)

    def read(self) -> DataFrame:
        """Return the current totals, with an ``active_days`` count in place of the dates."""
        totals = self._combine(super().read()).withColumn(
            "dates", size("dates").cast("long")
        )
        return totals.withColumnRenamed("dates", "active_days")
