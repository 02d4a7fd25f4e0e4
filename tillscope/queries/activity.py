"""Activity counts and the most active users."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import activity
from tillscope.queries.common import EVENTS_SQL, METRIC_COUNTS_SQL, METRIC_NAMES_SQL
from tillscope.sources.tables import load_events


def _counts_sql(group_keys: str) -> str:
    return f"SELECT {METRIC_COUNTS_SQL}, {group_keys} FROM {EVENTS_SQL} GROUP BY {group_keys}"


def _leaders_sql(period: str) -> str:
    return f"""
    SELECT metric, user_id, value, {period}
    FROM ({_counts_sql(f"user_id, {period}")}) UNPIVOT (value FOR metric IN ({METRIC_NAMES_SQL}))
    QUALIFY rank() OVER (PARTITION BY metric, {period} ORDER BY value DESC) = 1
    """


def events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions, cart removals, purchases and total events per day."""
    return activity.events_by_day(load_events(spark, data_dir))


EVENTS_BY_DAY_SQL = _counts_sql("date")


def events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions, cart removals, purchases and total events per month."""
    return activity.events_by_month(load_events(spark, data_dir))


EVENTS_BY_MONTH_SQL = _counts_sql("month")


def events_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions, cart removals, purchases and total events over the whole log."""
    return activity.events_total(load_events(spark, data_dir))


EVENTS_TOTAL_SQL = (
    f"SELECT sum(COLUMNS(* EXCLUDE month))::BIGINT FROM ({EVENTS_BY_MONTH_SQL})"
)


def user_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per user and day."""
    return activity.user_events_by_day(load_events(spark, data_dir))


USER_EVENTS_BY_DAY_SQL = _counts_sql("user_id, date")


def user_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per user and month."""
    return activity.user_events_by_month(load_events(spark, data_dir))


USER_EVENTS_BY_MONTH_SQL = _counts_sql("user_id, month")


def top_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with the highest count per day and metric, including ties."""
    return activity.top_users_by_day(load_events(spark, data_dir))


TOP_USERS_BY_DAY_SQL = _leaders_sql("date")


def top_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with the highest count per month and metric, including ties."""
    return activity.top_users_by_month(load_events(spark, data_dir))


TOP_USERS_BY_MONTH_SQL = _leaders_sql("month")


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per metric over the whole log."""
    return activity.most_active_users(load_events(spark, data_dir))


MOST_ACTIVE_USERS_SQL = f"""
SELECT metric, value, user_id
FROM ({_counts_sql("user_id")}) UNPIVOT (value FOR metric IN ({METRIC_NAMES_SQL}))
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value DESC, user_id NULLS LAST) <= 10
"""
