"""Queries that write reports and read them back from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.histograms import build_daily_histograms
from tillscope.operators.popularity import purchases_by_month
from tillscope.plans import reports, study
from tillscope.queries import activity, distributions, findings, popularity, revenue
from tillscope.queries.common import REPORT_MONTHS, cast_amounts_to_double
from tillscope.sources import report_csv
from tillscope.sources.tables import load_events
from tillscope.workspace import scratch_path

REPORT_CONTENT_SQL = {
    "events_by_day": activity.EVENTS_BY_DAY_SQL,
    "events_by_month": activity.EVENTS_BY_MONTH_SQL,
    "events_total": activity.EVENTS_TOTAL_SQL,
    "daily_count_histogram": distributions.DAILY_COUNT_HISTOGRAM_SQL,
    "top_users_by_day": activity.TOP_USERS_BY_DAY_SQL,
    "top_users_by_month": activity.TOP_USERS_BY_MONTH_SQL,
    "most_active_users": activity.MOST_ACTIVE_USERS_SQL,
    "turnover_by_day": revenue.TURNOVER_BY_DAY_SQL,
    "turnover_by_month": revenue.TURNOVER_BY_MONTH_SQL,
    "turnover_total": revenue.TURNOVER_TOTAL_SQL,
    "turnover_histogram": distributions.TURNOVER_HISTOGRAM_SQL,
    "top_spenders_by_day": revenue.TOP_SPENDERS_BY_DAY_SQL,
    "top_spenders_by_month": revenue.TOP_SPENDERS_BY_MONTH_SQL,
    "top_spenders": revenue.TOP_SPENDERS_SQL,
    "null_counts": popularity.NULL_COUNTS_SQL,
    "popular_products_by_month": popularity.POPULAR_PRODUCTS_BY_MONTH_SQL,
    "popular_brands_by_month": popularity.POPULAR_BRANDS_BY_MONTH_SQL,
    "popular_categories_by_month": popularity.POPULAR_CATEGORIES_BY_MONTH_SQL,
    "popular_products": popularity.POPULAR_PRODUCTS_SQL,
    "popular_brands": popularity.POPULAR_BRANDS_SQL,
    "popular_categories": popularity.POPULAR_CATEGORIES_SQL,
}


def _manifest_sql(report_specs: Sequence[reports.Report], total_type: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{report.name}' AS report, count(*) AS num_rows,
               coalesce(sum({report.measure}::DECIMAL(38, 2)), 0)::{total_type} AS control_total
        FROM ({REPORT_CONTENT_SQL[report.name]})
        """ for report in report_specs)


FULL_MANIFEST_SQL = _manifest_sql(reports.ALL_REPORTS, "DOUBLE")


def event_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven activity reports and return their row counts and control totals."""
    return reports.event_reports(
        load_events(spark, data_dir), scratch_path(spark, "reports")
    )


EVENT_REPORTS_SQL = _manifest_sql(reports.EVENT_REPORTS, "BIGINT")


def purchase_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 14 purchase reports and return their row counts and control totals."""
    output_dir = scratch_path(spark, "reports")
    return cast_amounts_to_double(
        reports.purchase_reports(load_events(spark, data_dir), output_dir)
    )


PURCHASE_REPORTS_SQL = _manifest_sql(reports.PURCHASE_REPORTS, "DOUBLE")


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five reports and query them for peaks, leaders, maxima and consistent best sellers."""
    output_dir = scratch_path(spark, "reports")
    reports.write_reports(load_events(spark, data_dir), output_dir, study.STUDY_REPORTS)
    return cast_amounts_to_double(
        study.report_findings(spark, output_dir, REPORT_MONTHS)
    )


REPORT_FINDINGS_SQL = f"""
SELECT 'peak_' || metric AS finding, NULL::BIGINT AS id, date, value FROM ({findings.PEAK_DAYS_SQL})
UNION ALL
SELECT 'frequent_event_leader', user_id, NULL, periods_led
FROM ({findings.LEADER_FREQUENCY_SQL}) QUALIFY periods_led = max(periods_led) OVER ()
UNION ALL
SELECT 'frequent_spending_leader', user_id, NULL, periods_led
FROM ({findings.LEADER_FREQUENCY_SPENDING_SQL}) QUALIFY periods_led = max(periods_led) OVER ()
UNION ALL
SELECT 'event_record', user_id, date, value FROM ({findings.RECORD_ROWS_SQL})
UNION ALL
SELECT 'spending_record', user_id, date, spending FROM ({findings.RECORD_ROWS_SPENDING_SQL})
UNION ALL
SELECT 'always_ranked', product_id, NULL, NULL FROM ({findings.ALWAYS_RANKED_SQL})
"""


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly purchase counts per brand to CSV and read them back."""
    report_df = purchases_by_month(load_events(spark, data_dir), "brand")
    path = scratch_path(spark, "purchases_by_month_brand")
    report_csv.write_report_csv(report_df, path)
    return report_csv.read_report_csv(spark, path, report_df.schema)


WRITE_REPORT_CSV_SQL = popularity.PURCHASES_BY_MONTH_BRAND_SQL


def write_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six histograms of daily activity and turnover and read them back."""
    path = scratch_path(spark, "histograms")
    report_csv.write_histogram(
        build_daily_histograms(load_events(spark, data_dir)), path
    )
    return report_csv.read_histogram(spark, path)


WRITE_HISTOGRAM_SQL = distributions.DAILY_HISTOGRAMS_SQL
