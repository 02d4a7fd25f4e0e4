"""Ingest CSV logs into a table with all their columns, and run analyses on that table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tillscope.operators.prepare import register_events, union_batches
from tillscope.session import run_concurrently
from tillscope.sources.event_csv import read_all_columns
from tillscope.sources.filesystem import SUCCESS_MARKER_OPTIONS, Location
from tillscope.sources.report_csv import read_report_csv, write_report_csv
from tillscope.sources.tables import SHOP_EVENTS_FILE, load_all_columns
from tillscope.workspace import scratch_scope

# Default analyses, each mapped to the SQL expression that is summed for its control total.
MEASURES = {
    "register_events": "num_rows",
    "conversion_funnel": "viewed + carted + purchased",
    "bought_together": "pair_baskets",
    "product_pagerank": "score * score",
    "linked_accounts": "group_size",
}
MANIFEST_COLUMNS = ("report", "num_rows", "control_total")


def store_logs(spark: SparkSession, log_paths: Sequence[str], data_dir: str) -> None:
    """Write all events, including invalid ones, to a new ``shop_events`` table in ``data_dir``.

    The table has the schema that the built-in queries expect, plus any extra columns in the logs.
    """
    events = read_all_columns(spark, log_paths).withColumn(
        "price", col("price").cast("double")
    )
    events.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{data_dir}/{SHOP_EVENTS_FILE}"
    )


def analyse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    analyses: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    log_paths: Sequence[str] = (),
    view_name: str = "shop_log",
) -> DataFrame:
    """Ingest the logs, if any are given, and write a report for each analysis of the stored table.

    The table is also registered as the SQL view ``view_name``. Fails before doing any work if a
    report already exists. Returns a manifest of each ``report`` with the ``num_rows`` and
    ``control_total`` of its files; for analyses not in ``MEASURES``, the total is the row count.
    """
    existing = [
        name for name in analyses if Location(spark, f"{output_dir}/{name}").exists()
    ]
    if existing:
        raise FileExistsError(f"{output_dir} already holds {', '.join(existing)}")
    if log_paths:
        store_logs(spark, log_paths, data_dir)
    if Location(spark, f"{data_dir}/{SHOP_EVENTS_FILE}/_temporary").exists():
        raise FileNotFoundError(f"the table in {data_dir} is unfinished")

    def run_analysis(name: str) -> DataFrame:
        with scratch_scope(spark):
            result = analyses[name](spark, data_dir)
            write_report_csv(result, f"{output_dir}/{name}")
        control_total = zeroifnull(F.sum(expr(MEASURES.get(name, "1")))).cast("double")
        stored_report = read_report_csv(spark, f"{output_dir}/{name}", result.schema)
        return stored_report.agg(lit(name), count("*"), control_total).toDF(
            *MANIFEST_COLUMNS
        )

    manifest = union_batches(run_concurrently(spark, run_analysis, analyses))
    register_events(load_all_columns(spark, data_dir), view_name)
    return manifest
