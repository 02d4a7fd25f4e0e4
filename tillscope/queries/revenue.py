"""Queries for turnover, user spending and top spenders."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import revenue
from tillscope.queries.common import PURCHASES_SQL, cast_amounts_to_double
from tillscope.sources.tables import load_events


def _sums_sql(alias: str, keys: str) -> str:
    return f"SELECT sum(paid)::DOUBLE AS {alias}, {keys} FROM {PURCHASES_SQL} GROUP BY {keys}"


def _top_spenders_sql(period: str) -> str:
    return f"""
    SELECT user_id, sum(paid)::DOUBLE AS spending, {period}
    FROM {PURCHASES_SQL} GROUP BY user_id, {period}
    QUALIFY rank() OVER (PARTITION BY {period} ORDER BY sum(paid) DESC NULLS LAST) = 1
    """


def turnover_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase prices by day."""
    return cast_amounts_to_double(revenue.turnover_by_day(load_events(spark, data_dir)))


TURNOVER_BY_DAY_SQL = _sums_sql("turnover", "date")


def turnover_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase prices by month."""
    return cast_amounts_to_double(
        revenue.turnover_by_month(load_events(spark, data_dir))
    )


TURNOVER_BY_MONTH_SQL = _sums_sql("turnover", "month")


def turnover_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all purchase prices."""
    return cast_amounts_to_double(revenue.turnover_total(load_events(spark, data_dir)))


TURNOVER_TOTAL_SQL = f"SELECT sum(paid)::DOUBLE AS turnover FROM {PURCHASES_SQL}"


def user_spending_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spending by user and day."""
    return cast_amounts_to_double(
        revenue.user_spending_by_day(load_events(spark, data_dir))
    )


USER_SPENDING_BY_DAY_SQL = _sums_sql("spending", "user_id, date")


def user_spending_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spending by user and month."""
    return cast_amounts_to_double(
        revenue.user_spending_by_month(load_events(spark, data_dir))
    )


USER_SPENDING_BY_MONTH_SQL = _sums_sql("spending", "user_id, month")


def top_spenders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top spender for each day, including ties."""
    return cast_amounts_to_double(
        revenue.top_spenders_by_day(load_events(spark, data_dir))
    )


TOP_SPENDERS_BY_DAY_SQL = _top_spenders_sql("date")


def top_spenders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top spender for each month, including ties."""
    return cast_amounts_to_double(
        revenue.top_spenders_by_month(load_events(spark, data_dir))
    )


TOP_SPENDERS_BY_MONTH_SQL = _top_spenders_sql("month")


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by total spending."""
    return cast_amounts_to_double(revenue.top_spenders(load_events(spark, data_dir)))


TOP_SPENDERS_SQL = f"""
{_sums_sql("spending", "user_id")} ORDER BY sum(paid) DESC NULLS LAST, user_id NULLS LAST LIMIT 10
"""


def turnover_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly turnover changes into volume, price and product entry and exit effects."""
    return cast_amounts_to_double(revenue.turnover_bridge(load_events(spark, data_dir)))


TURNOVER_BRIDGE_SQL = f"""
WITH sold AS (
    SELECT product_id, date_trunc('month', ts) AS start, count(*) AS units, sum(paid) AS amount
    FROM {PURCHASES_SQL} WHERE ts IS NOT NULL AND paid IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(coalesce(n.start, o.start + INTERVAL 1 MONTH), '%Y-%m') AS month,
       sum(o.amount)::DOUBLE AS previous_turnover, sum(n.amount)::DOUBLE AS turnover,
       coalesce(sum(((n.units - o.units) * o.amount)::DOUBLE / o.units), 0) AS volume_effect,
       coalesce(sum((n.amount * o.units - n.units * o.amount)::DOUBLE / o.units), 0)
           AS price_effect,
       coalesce(sum(n.amount) FILTER (o.units IS NULL), 0)::DOUBLE AS entry_effect,
       coalesce(sum(-o.amount) FILTER (n.units IS NULL), 0)::DOUBLE AS exit_effect
FROM sold n FULL JOIN sold o
  ON n.product_id IS NOT DISTINCT FROM o.product_id AND n.start = o.start + INTERVAL 1 MONTH
GROUP BY 1 HAVING count(n.units) > 0 AND count(o.units) > 0
"""
