"""Command-line interface. Each command runs one job and prints a summary of the result."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.prepare import prepare_events, register_events
from tillscope.plans import analyses, reports, study
from tillscope.plans.incremental import DailyReport, UserTotals
from tillscope.plans.late_events import MAX_FILE_ROWS, EventArchive
from tillscope.plans.loading import EventWarehouse
from tillscope.queries.index import get_all_queries
from tillscope.schema import RAW_EVENT_SCHEMA
from tillscope.session import build_session
from tillscope.sources.event_csv import read_event_csv
from tillscope.sources.filesystem import Location
from tillscope.sources.report_csv import read_report_csv, write_report_csv
from tillscope.sources.staging import stage_gzip_csv
from tillscope.sources.tables import load_events, load_all_columns
from tillscope.sources.text_logs import list_logs
from tillscope.streaming.burst_alerts import BurstAlerts
from tillscope.streaming.cart_matches import CartMatches
from tillscope.streaming.hourly_activity import HourlyActivity
from tillscope.streaming.inbox import read_file_stream
from tillscope.streaming.late_feed import LateEventsJob
from tillscope.streaming.popular_products import PopularProductsJob

REPORT_SETS = {
    "all": reports.ALL_REPORTS,
    "events": reports.EVENT_REPORTS,
    "purchases": reports.PURCHASE_REPORTS,
}
SUMMARIES = {"daily-report": DailyReport, "user-totals": UserTotals}
STREAMS = {
    "hourly-activity": HourlyActivity,
    "popular-products": PopularProductsJob,
    "burst-alerts": BurstAlerts,
    "cart-matches": CartMatches,
    "late-feed": LateEventsJob,
}


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage gzip-compressed logs as plain CSV that can be read in parallel."""
    return stage_gzip_csv(
        spark, list_logs(spark, args.archives), args.logs, resume=args.resume
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all activity, turnover and popularity reports from CSV logs."""
    return reports.run_all(
        spark, list_logs(spark, args.logs), args.reports, args.resume
    )


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all reports, or only the event or purchase reports, from the Parquet tables."""
    job = reports.resume_reports if args.resume else reports.run_reports
    return job(load_events(spark, args.tables), args.reports, REPORT_SETS[args.only])


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Optionally ingest CSV logs with all columns, then write the selected analyses as reports."""
    logs = list_logs(spark, args.logs) if args.logs else ()
    selected_queries = {
        name: query for name, query in get_all_queries().items() if name in args.run
    }
    return analyses.analyse(spark, args.tables, args.reports, selected_queries, logs)


def _run_findings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find peak days, recurring top users, maxima and consistent best sellers in stored reports."""
    return study.report_findings(spark, args.reports, args.months)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV logs into a typed event table and quarantine invalid rows."""
    warehouse = EventWarehouse(spark, args.table)
    warehouse.load(list_logs(spark, args.logs))
    return warehouse.summary()


def _run_update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally merge new CSV logs into a summary table."""
    summary = SUMMARIES[args.summary](spark, args.table)
    for log in list_logs(spark, args.logs):
        summary.merge(
            Location(spark, log).name, prepare_events(read_event_csv(spark, log))
        )
    return summary.read()


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a Parquet export to the event archive, or merge late events not yet archived."""
    archive = EventArchive(spark, args.table)
    raw_df = spark.read.schema(RAW_EVENT_SCHEMA).parquet(args.events)
    if args.late:
        return archive.merge_late(raw_df)
    archive.add_export(Location(spark, args.events).name, raw_df)
    return archive.read().groupBy("month").count()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the event archive's fragmented month partitions."""
    return EventArchive(spark, args.table, args.max_rows).compact()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on Parquet files arriving in an input folder."""
    job = STREAMS[args.job](spark, args.state)
    raw_df = read_file_stream(
        spark, args.inbox, job.source_schema, args.files_per_batch
    )
    job.start(raw_df, args.every).awaitTermination()
    return job.result()


def _write_and_reload(df: DataFrame, output_path: str | None) -> DataFrame:
    if not output_path:
        return df
    write_report_csv(df, output_path, header=True)
    return read_report_csv(df.sparkSession, output_path, df.schema, header=True)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on the shop's Parquet tables."""
    return _write_and_reload(
        get_all_queries()[args.name](spark, args.tables), args.output
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an ad hoc SQL statement on the prepared event log."""
    register_events(load_all_columns(spark, args.tables), args.view)
    return _write_and_reload(spark.sql(args.statement), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Analyse a shop's event log."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.add_argument(
            "--show", type=int, default=40, metavar="N", help="rows to print"
        )
        return subparser

    logs_help = "folder of CSV logs"
    tables_help = "folder of the Parquet tables or of a loaded table"
    reports_help = "folder to write the reports to"
    resume_help = "complete a run that stopped"

    subparser = add_command(
        "stage",
        _run_stage,
        archives="folder of .gz logs",
        logs="folder to land them in",
    )
    subparser.add_argument(
        "--resume", action="store_true", help="keep the logs that have landed"
    )

    subparser = add_command("run-all", _run_all, logs=logs_help, reports=reports_help)
    subparser.add_argument("--resume", action="store_true", help=resume_help)

    subparser = add_command(
        "reports", _run_reports, tables=tables_help, reports=reports_help
    )
    subparser.add_argument("--only", choices=REPORT_SETS, default="all")
    subparser.add_argument("--resume", action="store_true", help=resume_help)

    subparser = add_command(
        "analyse", _run_analyse, tables=tables_help, reports=reports_help
    )
    subparser.add_argument(
        "--logs", help=f"{logs_help} to store first; omit it in later runs"
    )
    subparser.add_argument(
        "--run",
        nargs="+",
        choices=get_all_queries(),
        default=list(analyses.MEASURES),
        metavar="NAME",
        help="names as for the query command; default: %(default)s",
    )

    subparser = add_command(
        "findings", _run_findings, reports="folder written by run-all"
    )
    subparser.add_argument(
        "--months", nargs="+", metavar="YYYY-MM", help="default: all with sales"
    )

    add_command("load", _run_load, logs=logs_help, table="folder of the event table")

    subparser = add_command(
        "update", _run_update, logs=logs_help, table="folder of the summary"
    )
    subparser.add_argument("--summary", choices=SUMMARIES, required=True)

    subparser = add_command(
        "archive", _run_archive, events="Parquet events", table="folder of the archive"
    )
    subparser.add_argument(
        "--late", action="store_true", help="add only unknown events, once each"
    )

    subparser = add_command("compact", _run_compact, table="folder of the archive")
    subparser.add_argument(
        "--max-rows", type=int, default=MAX_FILE_ROWS, help="rows per file"
    )

    subparser = add_command(
        "stream", _run_stream, inbox="folder to watch", state="the job's own folder"
    )
    subparser.add_argument("--job", choices=STREAMS, required=True)
    subparser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    subparser.add_argument("--files-per-batch", type=int, metavar="N")

    output_help = "new folder for the whole result, as CSV with a header"
    subparser = add_command(
        "sql", _run_sql, tables=tables_help, statement="a query on the view"
    )
    subparser.add_argument(
        "--view", default="shop_log", help="the log's name; default: %(default)s"
    )
    subparser.add_argument("--output", help=output_help)

    subparser = add_command("query", _run_query, tables=tables_help)
    subparser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of those below"
    )
    subparser.add_argument("--output", help=output_help)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {q.__doc__}" for name, q in get_all_queries().items()
    )
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Run a command in an existing Spark session and return its summary."""
    args = _build_parser().parse_args(argv)
    return args.action(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Create a Spark session, run a command and print its summary."""
    args = _build_parser().parse_args(argv)
    with build_session() as spark:
        try:
            args.action(spark, args).show(args.show, truncate=False)
        except (FileExistsError, FileNotFoundError) as error:
            sys.exit(f"tillscope: {error}")
