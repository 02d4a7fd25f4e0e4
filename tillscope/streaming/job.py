"""Base classes and helpers shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillscope.functions.time import month_of
from tillscope.operators.joins import null_safe_join, upsert
from tillscope.schema import RAW_EVENT_SCHEMA
from tillscope.session import rebind_to_session, clone_session
from tillscope.sources.committed_table import Batch, CommittedTable, AutoCompactingTable
from tillscope.sources.filesystem import Location
from tillscope.workspace import Workspace


def build_raw_schema(*column_names: str) -> StructType:
    """Build a streaming source schema from a subset of the raw event columns."""
    return StructType([RAW_EVENT_SCHEMA[name] for name in column_names])


class StreamJob(ABC):
    """Base class for streaming raw events into tables stored alongside the job's checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and each table
    skips the IDs it has already committed. This gives exactly-once writes.
    """

    source_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Define the streaming transformation whose output is passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Commit one micro-batch of changes. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` (e.g. ``"1 minute"``).

        Without an interval, the query processes all available input and then stops.
        """
        job_dir = Location(self.spark, self.folder)
        checkpoint = job_dir / "checkpoint"
        if not checkpoint.exists() and any(
            map(CommittedTable.exists_at, job_dir.children())
        ):
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise FileNotFoundError(
                f"{checkpoint} is gone; start the job in a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(raw_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(checkpoint))
            .foreachBatch(self._handle_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(raw_df).awaitTermination()
        return self.result()

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, Batch("stream", batch_id))


class AggregatingJob(StreamJob):
    """Base class for jobs that emit the updated rows of a stateful streaming aggregation."""

    output_mode = "update"

    def state_partitions(self) -> int:
        """Return the number of state store partitions, which is fixed after the first start."""
        return self.spark.sparkContext.defaultParallelism

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Each state partition writes files every batch, so a count tuned for large shuffles is
        # too high. Spark reads it from the session config, so run the query in a cloned session.
        conf = {"spark.sql.shuffle.partitions": str(self.state_partitions())}
        return super().start(
            rebind_to_session(clone_session(self.spark, conf), raw_df), interval
        )

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it exactly once, even if
        # the tables have already committed it.
        with Workspace(self.spark, "changes") as workspace:
            super()._handle_batch(workspace.save(batch_df), batch_id)


class DatePartitionedTable(AutoCompactingTable):
    """An incrementally loaded table optimized for reading or updating a few dates at a time.

    Reads by ``date`` prune segments using commit metadata, months using partition directories,
    and days using file statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        schema = f"{columns}, date date, month string"
        super().__init__(spark, path, schema, ["month"], "date", fold)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", month_of("date")).sortWithinPartitions(
            "month", "date"
        )

    def on(self, dates: Collection[date]) -> DataFrame:
        months = {day.isoformat()[:7] for day in dates}
        return super().on(dates).filter(col("month").isin(months)).drop("month")

    def upsert(self, df: DataFrame, keys: Sequence[str], batch: Batch) -> None:
        """Upsert rows by ``keys``. Only dates where an existing row changed are rewritten."""
        if self.has_applied(batch):
            return
        with Workspace(self._spark, "upsert") as workspace:
            df = workspace.save(df)
            existing_df = self.on(get_distinct_periods(df, "date"))
            matched_df = workspace.save(
                null_safe_join(existing_df, df.select(*keys), keys, "left_semi")
            )
            changes_df = null_safe_join(df, matched_df, df.columns, "left_anti")
            dates = get_distinct_periods(
                null_safe_join(matched_df, df, df.columns, "left_anti"), "date"
            )
            self.replace_partitions(
                upsert(self.on(dates), changes_df, keys), dates, batch
            )


def get_distinct_periods(df: DataFrame, period_col: str) -> list:
    """Collect the distinct dates or months in ``period_col``."""
    return [row[period_col] for row in df.select(period_col).distinct().collect()]
