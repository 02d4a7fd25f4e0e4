"""Validate CSV logs and load them into a typed event table, quarantining invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from tillscope.functions.columns import all_not_null, null_safe_isin
from tillscope.functions.time import month_of
from tillscope.operators.prepare import parse_event_time
from tillscope.schema import EVENT_KEY_COLUMNS, EVENT_TYPES
from tillscope.sources.event_csv import read_event_lines
from tillscope.sources.filesystem import Location
from tillscope.sources.tables import open_warehouse_table


def validate_events(lines: DataFrame) -> DataFrame:
    """Parse the timestamps of CSV lines and add ``month`` and ``status`` columns.

    The status is the first failed check, or ``loaded``. A null brand or category is allowed.
    """
    status = (
        when(~col("fits_header"), "bad_shape")
        .when(isnull("event_time"), "bad_time")
        .when(~null_safe_isin("event_type", EVENT_TYPES), "bad_type")
        .when(~all_not_null(["user_id", "product_id"]), "bad_id")
        .when(isnull("price") | (col("price") < 0), "bad_price")
        .otherwise("loaded")
    )
    return parse_event_time(lines).select("*", month_of(), status.alias("status"))


class EventWarehouse:
    """Valid events partitioned by source file and month, plus a quarantine of rejected lines.

    Both areas are written in one pass and committed atomically, so each line of a loaded file is
    in exactly one of them at all times.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._table = open_warehouse_table(spark, table_dir)

    def load(self, log_paths: Sequence[str]) -> None:
        """Load log files, overwriting any data previously loaded under the same file name."""
        log_paths = list(dict.fromkeys(log_paths))
        file_names = {Location(self._spark, path).name for path in log_paths}
        if len(file_names) < len(log_paths):
            raise ValueError("logs are told apart by name, but two have the same")
        is_valid = col("status") == "loaded"
        validated_df = validate_events(read_event_lines(self._spark, log_paths)).select(
            *(when(is_valid, col(name)).alias(name) for name in EVENT_KEY_COLUMNS),
            when(~is_valid, col("line")).alias("line"),
            when(is_valid, "events").otherwise("quarantine").alias("area"),
            "status",
            "file_name",
            "month",
        )
        self._table.replace_partitions(validated_df, sorted(file_names))

    def _area(self, area: str) -> DataFrame:
        return self._table.read().filter(col("area") == area)

    def events(self) -> DataFrame:
        """Return the valid events as a prepared log. Filtering on ``month`` prunes partitions."""
        return self._area("events").select(*EVENT_KEY_COLUMNS, "file_name", "month")

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reason."""
        return self._area("quarantine").select("file_name", "month", "line", "status")

    def summary(self) -> DataFrame:
        """Count stored lines by file, month and status."""
        grouped = self._table.read().groupBy("file_name", "month", "status")
        return grouped.agg(count("*").alias("num_lines"))
