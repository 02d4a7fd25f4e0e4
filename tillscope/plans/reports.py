"""Standard report definitions and the jobs that write them.

Each report is written to its own directory of headerless CSV part files. The event log is
aggregated once into a few summary tables, from which all 21 reports are derived.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillscope.functions.metrics import sum_columns
from tillscope.functions.time import month_of
from tillscope.operators import histograms
from tillscope.operators.activity import (
    TOP_USERS,
    get_overall_leaders,
    get_period_leaders,
    roll_up,
)
from tillscope.operators.popularity import (
    TOP_BRANDS,
    TOP_CATEGORIES,
    TOP_PRODUCTS,
    rank_monthly_purchases,
)
from tillscope.operators.prepare import prepare_events, union_batches
from tillscope.operators.ranking import top_overall
from tillscope.operators.revenue import get_period_top_spenders, roll_up_spending
from tillscope.plans.summaries import OnePassSummaries, Summaries
from tillscope.schema import AMOUNT_TYPE, METRICS_DDL, RAW_EVENT_SCHEMA, REPORT_COLUMNS
from tillscope.session import run_concurrently
from tillscope.sources.event_csv import read_event_csv
from tillscope.sources.filesystem import Location
from tillscope.sources.report_csv import (
    HISTOGRAM_SCHEMA,
    read_report_csv,
    write_report_csv,
)
from tillscope.workspace import Workspace


@dataclass(frozen=True)
class Report:
    """Definition of how a report is computed and stored.

    ``source`` names the input table on :class:`Summaries`, and ``build`` derives the
    report from that table. ``measure`` is the column that is summed for the control total.
    """

    name: str
    schema: str
    measure: str
    source: str
    build: Callable[[DataFrame], DataFrame]

    def location(self, spark: SparkSession, reports_dir: str) -> Location:
        return Location(spark, f"{reports_dir}/{self.name}")

    def write(self, source_df: DataFrame, reports_dir: str) -> None:
        write_report_csv(self.build(source_df), f"{reports_dir}/{self.name}")

    def read(self, spark: SparkSession, reports_dir: str) -> DataFrame:
        location = self.location(spark, reports_dir)
        if not location.is_complete():
            raise FileNotFoundError(f"{location} is missing or unfinished")
        return read_report_csv(spark, str(location), self.schema)


_TURNOVER_DDL = f"turnover {AMOUNT_TYPE.simpleString()}"
_SPENDING_DDL = f"spending {AMOUNT_TYPE.simpleString()}"
_BEST_SELLER_SPECS = (
    ("popular_products", "product_id", TOP_PRODUCTS),
    ("popular_brands", "brand", TOP_BRANDS),
    ("popular_categories", "category_code", TOP_CATEGORIES),
)


def _turnover_report(
    name: str, schema: str, get_group_keys: Callable[[], list]
) -> Report:
    def build(spending: DataFrame) -> DataFrame:
        return roll_up_spending(spending, "turnover", *get_group_keys())

    return Report(name, schema, "turnover", "spending", build)


def _best_seller_report(name: str, dimension: str, k: int, by_month: bool) -> Report:
    def build(sales: DataFrame) -> DataFrame:
        keys = [dimension, "month"] if by_month else [dimension]
        counts = (
            sales.dropna(subset=dimension)
            .groupBy(keys)
            .agg(*sum_columns(["purchase_count"]))
        )
        if by_month:
            return rank_monthly_purchases(counts, dimension, k)
        return top_overall(
            counts.select("purchase_count", *keys), "purchase_count", dimension, k
        )

    schema = f"purchase_count bigint, {dimension} {RAW_EVENT_SCHEMA[dimension].dataType.simpleString()}"
    if by_month:
        name = f"{name}_by_month"
        schema = f"{schema}, rank bigint, month string"
    return Report(name, schema, "purchase_count", "sales", build)


def _monthly_top_spenders(spending: DataFrame) -> DataFrame:
    by_month = roll_up_spending(spending, "spending", "user_id", month_of("date"))
    return get_period_top_spenders(by_month, "month")


def _top_spenders(spending: DataFrame) -> DataFrame:
    by_user = roll_up_spending(spending, "spending", "user_id")
    return top_overall(by_user, "spending", "user_id", TOP_USERS)


EVENT_REPORTS = (
    Report(
        "events_by_day",
        f"{METRICS_DDL}, date date",
        "num_events",
        "days",
        lambda daily_counts: daily_counts,
    ),
    Report(
        "events_by_month",
        f"{METRICS_DDL}, month string",
        "num_events",
        "days",
        lambda daily_counts: roll_up(daily_counts, month_of("date")),
    ),
    Report("events_total", METRICS_DDL, "num_events", "days", roll_up),
    Report(
        "daily_count_histogram",
        HISTOGRAM_SCHEMA,
        "num_days",
        "days",
        histograms.bin_counts,
    ),
    Report(
        "top_users_by_day",
        "metric string, user_id bigint, value bigint, date date",
        "value",
        "user_days",
        lambda user_days: get_period_leaders(user_days, "date"),
    ),
    Report(
        "top_users_by_month",
        "metric string, user_id bigint, value bigint, month string",
        "value",
        "user_days",
        lambda user_days: get_period_leaders(
            roll_up(user_days, "user_id", month_of("date")), "month"
        ),
    ),
    Report(
        "most_active_users",
        "metric string, value bigint, user_id bigint",
        "value",
        "user_days",
        lambda user_days: get_overall_leaders(roll_up(user_days, "user_id")),
    ),
)

PURCHASE_REPORTS = (
    _turnover_report(
        "turnover_by_day", f"{_TURNOVER_DDL}, date date", lambda: ["date"]
    ),
    _turnover_report(
        "turnover_by_month",
        f"{_TURNOVER_DDL}, month string",
        lambda: [month_of("date")],
    ),
    _turnover_report("turnover_total", _TURNOVER_DDL, lambda: []),
    Report(
        "turnover_histogram",
        HISTOGRAM_SCHEMA,
        "num_days",
        "spending",
        lambda spending: histograms.bin_amounts(
            roll_up_spending(spending, "turnover", "date")
        ),
    ),
    Report(
        "top_spenders_by_day",
        f"user_id bigint, {_SPENDING_DDL}, date date",
        "spending",
        "spending",
        lambda spending: get_period_top_spenders(spending, "date"),
    ),
    Report(
        "top_spenders_by_month",
        f"user_id bigint, {_SPENDING_DDL}, month string",
        "spending",
        "spending",
        _monthly_top_spenders,
    ),
    Report(
        "top_spenders",
        f"{_SPENDING_DDL}, user_id bigint",
        "spending",
        "spending",
        _top_spenders,
    ),
    Report(
        "null_counts",
        "column_name string, null_count bigint",
        "null_count",
        "nulls",
        lambda counts: counts,
    ),
    *(_best_seller_report(*spec, by_month=True) for spec in _BEST_SELLER_SPECS),
    *(_best_seller_report(*spec, by_month=False) for spec in _BEST_SELLER_SPECS),
)

ALL_REPORTS = (*EVENT_REPORTS, *PURCHASE_REPORTS)
REPORTS_BY_NAME = {report.name: report for report in ALL_REPORTS}


def build_manifest(
    spark: SparkSession, reports_dir: str, reports: Sequence[Report]
) -> DataFrame:
    """Compute each report's ``num_rows`` and ``control_total`` from its stored files."""
    report_dfs = [
        report.read(spark, reports_dir).select(
            lit(report.name).alias("report"),
            lit(1).alias("rows"),
            col(report.measure).alias("measure"),
        )
        for report in reports
    ]
    report_names = explode(lit([report.name for report in reports]))
    defaults_df = spark.range(1, numPartitions=1).select(
        report_names.alias("report"), lit(0).alias("rows"), lit(0).alias("measure")
    )
    return (
        union_batches([*report_dfs, defaults_df])
        .groupBy("report")
        .agg(F.sum("rows").alias("num_rows"), F.sum("measure").alias("control_total"))
    )


def write_reports(
    events: DataFrame,
    reports_dir: str,
    reports: Sequence[Report] = ALL_REPORTS,
    read_once: bool = False,
) -> None:
    """Write reports concurrently, failing before any work starts if one already exists.

    ``read_once`` computes all summaries in a single pass, which is faster for text sources.
    """
    spark = events.sparkSession
    existing = [
        report.name
        for report in reports
        if report.location(spark, reports_dir).exists()
    ]
    if existing:
        raise FileExistsError(f"{reports_dir} already holds {', '.join(existing)}")
    reports_by_source = defaultdict(list)
    for report in reports:
        reports_by_source[report.source].append(report)

    with Workspace(spark, "reports") as workspace:
        summaries_cls = OnePassSummaries if read_once else Summaries
        summaries = summaries_cls(events.select(*REPORT_COLUMNS), workspace)

        def write_reports_for_source(source: str) -> None:
            source_df = getattr(summaries, source)
            run_concurrently(
                spark,
                lambda report: report.write(source_df, reports_dir),
                reports_by_source[source],
            )

        run_concurrently(spark, write_reports_for_source, reports_by_source)


def run_reports(
    events: DataFrame,
    reports_dir: str,
    reports: Sequence[Report] = ALL_REPORTS,
    read_once: bool = False,
) -> DataFrame:
    """Run :func:`write_reports` and return the manifest."""
    write_reports(events, reports_dir, reports, read_once)
    return build_manifest(events.sparkSession, reports_dir, reports)


def event_reports(events: DataFrame, reports_dir: str) -> DataFrame:
    """Write the seven activity reports and return their manifest."""
    return run_reports(events, reports_dir, EVENT_REPORTS)


def purchase_reports(events: DataFrame, reports_dir: str) -> DataFrame:
    """Write the 14 reports on turnover, spenders and best sellers and return their manifest."""
    return run_reports(events, reports_dir, PURCHASE_REPORTS)


def resume_reports(
    events: DataFrame,
    reports_dir: str,
    reports: Sequence[Report] = ALL_REPORTS,
    read_once: bool = False,
) -> DataFrame:
    """Resume an interrupted run. The manifest's ``action`` is ``kept`` or ``written``.

    A report is skipped if Spark marked its directory as complete. Partial output from incomplete
    reports is moved to ``reports_dir/_unfinished`` for inspection.
    """
    spark = events.sparkSession
    pending = [
        report
        for report in reports
        if not report.location(spark, reports_dir).is_complete()
    ]
    for report in pending:
        report.location(spark, reports_dir).set_aside()
    write_reports(events, reports_dir, pending, read_once)

    was_written = col("report").isin([report.name for report in pending])
    action = when(was_written, "written").otherwise("kept").alias("action")
    return build_manifest(spark, reports_dir, reports).select(
        "report", action, "num_rows", "control_total"
    )


def run_all(
    spark: SparkSession,
    log_paths: Sequence[str],
    reports_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Write all 21 reports from CSV logs and return the manifest. The CSV is parsed only once."""
    job = resume_reports if resume else run_reports
    return job(
        prepare_events(read_event_csv(spark, log_paths)),
        reports_dir,
        ALL_REPORTS,
        read_once=True,
    )
