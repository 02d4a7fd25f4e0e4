"""Follow-up analysis: derive key findings from stored reports without reading the event log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillscope.operators.findings import (
    always_ranked,
    count_periods_led,
    find_peak_days,
    get_max_rows,
)
from tillscope.operators.prepare import union_batches
from tillscope.plans.reports import REPORTS_BY_NAME
from tillscope.schema import AMOUNT_TYPE, METRICS
from tillscope.session import run_concurrently
from tillscope.sources.report_csv import verify_report
from tillscope.workspace import materialize

STUDY_REPORTS = (
    REPORTS_BY_NAME["events_by_day"],
    REPORTS_BY_NAME["turnover_by_day"],
    REPORTS_BY_NAME["top_users_by_day"],
    REPORTS_BY_NAME["top_spenders_by_day"],
    REPORTS_BY_NAME["popular_products_by_month"],
)


def _to_finding_schema(
    df: DataFrame, name: Column | str, **column_map: str
) -> DataFrame:
    """Project to the findings schema. ``column_map`` maps id, date and value to source columns."""
    field_types = {"id": "long", "date": "date", "value": AMOUNT_TYPE}
    columns = (
        (col(column_map[field]) if field in column_map else lit(None))
        .cast(dtype)
        .alias(field)
        for field, dtype in field_types.items()
    )
    return df.select(lit(name).alias("finding"), *columns)


def _build_peak_findings(daily_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    name = concat(lit("peak_"), "metric")
    return _to_finding_schema(
        find_peak_days(daily_df, measures), name, date="date", value="value"
    )


def _build_leader_findings(
    leaders: DataFrame, label: str, value_col: str
) -> list[DataFrame]:
    frequent_leaders = get_max_rows(count_periods_led(leaders), "periods_led")
    record_holders = get_max_rows(leaders, value_col)
    return [
        _to_finding_schema(
            frequent_leaders,
            f"frequent_{label}_leader",
            id="user_id",
            value="periods_led",
        ),
        _to_finding_schema(
            record_holders,
            f"{label}_record",
            id="user_id",
            date="date",
            value=value_col,
        ),
    ]


def report_findings(
    spark: SparkSession, reports_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Find peak days, most frequent leaders, record holders and products ranked in all ``months``.

    Returns one row per finding and entity, including ties. Fails fast if an input report is
    malformed.
    """
    report_dfs = [report.read(spark, reports_dir) for report in STUDY_REPORTS]
    run_concurrently(spark, verify_report, report_dfs)
    activity, turnover, top_users, top_spenders, top_products = report_dfs
    event_leaders = materialize(top_users.filter(col("metric") == "num_events"))
    always_ranked_products = always_ranked(top_products, "product_id", months)
    return union_batches(
        [
            _build_peak_findings(activity, METRICS),
            _build_peak_findings(turnover, ["turnover"]),
            *_build_leader_findings(event_leaders, "event", "value"),
            *_build_leader_findings(top_spenders, "spending", "spending"),
            _to_finding_schema(
                always_ranked_products, "always_ranked", id="product_id"
            ),
        ]
    )
