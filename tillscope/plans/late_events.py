"""Event archive: ingest exports, merge late-arriving and redelivered events, and compact files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillscope.functions.columns import null_safe_isin
from tillscope.functions.metrics import sum_columns
from tillscope.functions.money import amount_paid, to_price
from tillscope.functions.time import month_of, parse_time
from tillscope.operators.joins import null_safe_join
from tillscope.operators.quality import mark_new_events
from tillscope.schema import EVENT_KEY_COLUMNS, RAW_EVENT_SCHEMA
from tillscope.sources.committed_table import Batch, CommittedTable
from tillscope.workspace import materialize

MAX_FILE_ROWS = 1_000_000


def _with_month(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(*EVENT_KEY_COLUMNS, month_of(parse_time("event_time")))


class EventArchive:
    """Append-only table of unmodified raw events, partitioned by month."""

    def __init__(
        self, spark: SparkSession, table_dir: str, max_file_rows: int = MAX_FILE_ROWS
    ):
        schema = StructType([*RAW_EVENT_SCHEMA]).add("month", "string")
        self._table = CommittedTable(
            spark, table_dir, schema, ["month"], max_file_rows=max_file_rows
        )
        self._max_file_rows = max_file_rows

    def read(self) -> DataFrame:
        """Return all archived events."""
        return self._table.read()

    def add_export(self, export_name: str, raw_events: DataFrame) -> None:
        """Append an export, including duplicates, unless one with this name was already ingested."""
        self._table.append(_with_month(raw_events), Batch(export_name))

    def merge_late(self, late_events: DataFrame) -> DataFrame:
        """Deduplicate late-arriving events and append those not already in the archive.

        The lookup only scans the month partitions present in ``late_events``. Returns per-month
        row counts (before, offered, added and after) and the turnover added.
        """
        existing_df = self._table.read()
        incoming_df = materialize(
            _with_month(late_events)
            .groupBy(*EVENT_KEY_COLUMNS, "month")
            .agg(count("*").alias("copies"))
        )
        months = [row.month for row in incoming_df.select("month").distinct().collect()]
        flagged_df = mark_new_events(
            incoming_df, existing_df.filter(null_safe_isin("month", months))
        )
        self._table.append(flagged_df.filter("is_new"))
        return _count_monthly_changes(
            existing_df, incoming_df, self._table.last_written()
        )

    def _files(self) -> DataFrame:
        """Return each month's file count, row count and maximum rows per file (``fullest``)."""
        rows_per_file = (
            self._table.read_with_origin().groupBy("month", "file_path").count()
        )
        monthly_stats = rows_per_file.groupBy("month").agg(
            count("*"), F.sum("count"), F.max("count")
        )
        return materialize(monthly_stats.toDF("month", "files", "rows", "fullest"))

    def compact(self) -> DataFrame:
        """Rewrite month partitions with an oversized file or over twice the minimum file count.

        New files are committed atomically, so an interruption cannot lose or duplicate rows.
        Replaced files are then deleted if this instance wrote them; otherwise they are listed by
        :meth:`unused_folders`. Returns ``files_before`` and ``files_after`` for every month.
        """
        max_rows = self._max_file_rows
        before = self._files()
        min_files = ceil(col("rows") / max_rows)
        to_compact = before.filter(
            (col("fullest") > max_rows) | (col("files") > 2 * min_files)
        )
        if months := [row.month for row in to_compact.collect()]:
            events = self._table.read_with_origin().filter(
                null_safe_isin("month", months)
            )
            # Hash on file position rather than content so duplicate rows don't cause skew.
            # An oversized bucket is split into two files, which stays within 2 * min_files.
            bucket = pmod(xxhash64("file_path", "row_index"), min_files)
            repartitioned_df = null_safe_join(
                events, broadcast(to_compact), ["month"]
            ).repartition("month", bucket)
            self._table.replace_partitions(repartitioned_df, months)
        self._table.expire()
        after = self._files().select("month", col("files").alias("files_after"))
        return null_safe_join(
            before.select("month", before.files.alias("files_before")), after, ["month"]
        )

    def unused_folders(self) -> list[str]:
        """List directories with no live rows, for cleanup by a retention policy."""
        return self._table.unused_folders()


def _count_monthly_changes(
    existing_df: DataFrame, incoming_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    count_columns = ["rows_before", "rows_offered", "rows_added"]
    turnover = amount_paid(to_price("price")).alias("turnover_added")
    return (
        existing_df.select("month", lit(1).alias("rows_before"))
        .unionByName(
            incoming_df.select("month", col("copies").alias("rows_offered")),
            allowMissingColumns=True,
        )
        .unionByName(
            added_df.select("month", lit(1).alias("rows_added"), turnover),
            allowMissingColumns=True,
        )
        .groupBy("month")
        .agg(*sum_columns([*count_columns, "turnover_added"]))
        .fillna(0, count_columns)
        .withColumn("rows_after", col("rows_before") + col("rows_added"))
        .select("month", *count_columns, "rows_after", "turnover_added")
    )
