"""Queries for event shares, peak days, top users and consistently best-selling products."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.time import date_of
from tillscope.operators import findings
from tillscope.operators.activity import (
    aggregate_activity_and_turnover,
    events_total,
    top_users_by_day,
)
from tillscope.operators.popularity import popular_products_by_month
from tillscope.operators.revenue import top_spenders_by_day
from tillscope.queries.activity import EVENTS_TOTAL_SQL, TOP_USERS_BY_DAY_SQL
from tillscope.queries.common import (
    EVENTS_SQL,
    METRIC_COUNTS_SQL,
    REPORT_MONTHS,
    cast_amounts_to_double,
)
from tillscope.queries.popularity import POPULAR_PRODUCTS_BY_MONTH_SQL
from tillscope.queries.revenue import TOP_SPENDERS_BY_DAY_SQL
from tillscope.schema import METRICS, TYPE_METRICS
from tillscope.sources.tables import load_events
from tillscope.workspace import materialize

_EVENT_LEADERS_SQL = (
    f"(SELECT * FROM ({TOP_USERS_BY_DAY_SQL}) WHERE metric = 'num_events')"
)


def _load_event_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users_by_day(load_events(spark, data_dir), ["num_events"])


def _frequency_sql(leaders_sql: str) -> str:
    return f"""
    SELECT user_id, count(*) AS periods_led FROM ({leaders_sql}) WHERE user_id IS NOT NULL GROUP BY 1
    """


def event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, carts, cart removals and purchases as shares of their combined count."""
    return findings.compute_event_share(events_total(load_events(spark, data_dir)))


EVENT_SHARE_SQL = f"""
SELECT metric, value, value / nullif(sum(value) OVER (), 0) AS share
FROM ({EVENTS_TOTAL_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(TYPE_METRICS)}))
"""


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak days for each activity metric and for turnover."""
    daily_df = aggregate_activity_and_turnover(load_events(spark, data_dir), date_of())
    return cast_amounts_to_double(
        findings.find_peak_days(daily_df, [*METRICS, "turnover"])
    )


PEAK_DAYS_SQL = f"""
WITH days AS (
    SELECT date, {METRIC_COUNTS_SQL}, sum(paid) AS turnover FROM {EVENTS_SQL} GROUP BY date
)
SELECT metric, date, amount::DOUBLE AS value
FROM days UNPIVOT (amount FOR metric IN ({", ".join(METRICS)}, turnover))
QUALIFY amount = max(amount) OVER (PARTITION BY metric)
"""


def leader_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each user had the most events."""
    return findings.count_periods_led(_load_event_leaders(spark, data_dir))


LEADER_FREQUENCY_SQL = _frequency_sql(_EVENT_LEADERS_SQL)


def leader_frequency_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each user was the top spender."""
    return findings.count_periods_led(top_spenders_by_day(load_events(spark, data_dir)))


LEADER_FREQUENCY_SPENDING_SQL = _frequency_sql(TOP_SPENDERS_BY_DAY_SQL)


def record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, date) rows with the highest daily event count."""
    return findings.get_max_rows(_load_event_leaders(spark, data_dir), "value")


RECORD_ROWS_SQL = (
    f"SELECT * FROM {_EVENT_LEADERS_SQL} QUALIFY value = max(value) OVER ()"
)


def record_rows_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, date) rows with the highest daily spending."""
    leaders_df = top_spenders_by_day(load_events(spark, data_dir))
    return cast_amounts_to_double(findings.get_max_rows(leaders_df, "spending"))


RECORD_ROWS_SPENDING_SQL = f"""
SELECT * FROM ({TOP_SPENDERS_BY_DAY_SQL}) QUALIFY spending = max(spending) OVER ()
"""


def rows_at_user_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily leader rows whose event count equals the most frequent leader's maximum."""
    leaders_df = materialize(_load_event_leaders(spark, data_dir))
    return findings.get_rows_matching_user_max(
        leaders_df, findings.most_frequent_leader_subquery(leaders_df), "value"
    )


ROWS_AT_USER_BEST_SQL = f"""
WITH leaders AS {_EVENT_LEADERS_SQL},
chosen AS (SELECT user_id FROM ({LEADER_FREQUENCY_SQL}) ORDER BY periods_led DESC, user_id LIMIT 1)
SELECT * FROM leaders WHERE value = (SELECT max(value) FROM leaders JOIN chosen USING (user_id))
"""


def user_leader_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily leader rows for the user with the highest single-day event count."""
    leaders_df = materialize(_load_event_leaders(spark, data_dir))
    return findings.get_periods_led_by_user(
        leaders_df, findings.top_user_subquery(leaders_df, "value")
    )


USER_LEADER_ROWS_SQL = f"""
WITH leaders AS (SELECT * FROM {_EVENT_LEADERS_SQL} WHERE user_id IS NOT NULL)
SELECT * FROM leaders
WHERE user_id = (SELECT user_id FROM leaders ORDER BY value DESC, user_id LIMIT 1)
"""


def ranking_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly top 50 products into one column per month."""
    ranked_df = popular_products_by_month(load_events(spark, data_dir))
    return findings.pivot_rankings(ranked_df, "product_id", REPORT_MONTHS)


_MONTH_COLUMNS_SQL = ", ".join(
    f"max(product_id) FILTER (month = '{month}') AS m_{month.replace('-', '_')}"
    for month in REPORT_MONTHS
)
RANKING_PIVOT_SQL = f"""
SELECT position, {_MONTH_COLUMNS_SQL}
FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY rank, product_id) AS position
    FROM ({POPULAR_PRODUCTS_BY_MONTH_SQL}) WHERE month IN {REPORT_MONTHS}
)
GROUP BY position
"""


def always_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products ranked in the top 50 in every report month."""
    ranked_df = popular_products_by_month(load_events(spark, data_dir))
    return findings.always_ranked(ranked_df, "product_id", REPORT_MONTHS)


ALWAYS_RANKED_SQL = (
    f"WITH ranked AS ({POPULAR_PRODUCTS_BY_MONTH_SQL}) "
    + " INTERSECT ".join(
        f"SELECT product_id FROM ranked WHERE month = '{month}'"
        for month in REPORT_MONTHS
    )
)
