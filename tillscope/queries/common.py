"""Shared constants, helpers and SQL fragments for the predefined queries."""

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tillscope.schema import METRICS
from tillscope.session import rebind_to_session, build_small_task_session

# Months covered by the event log, and the start of the holdout month for model evaluation.
REPORT_MONTHS = (
    "2019-10",
    "2019-11",
    "2019-12",
    "2020-01",
    "2020-02",
    "2020-03",
    "2020-04",
)
HOLDOUT_START = date(2020, 4, 1)


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for client compatibility."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def runs_in_small_tasks(query: Callable[[SparkSession, str], DataFrame]) -> Callable:
    """Decorate a query to use more, smaller tasks. Use when each task sorts its entire input."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return rebind_to_session(
            spark, query(build_small_task_session(spark), data_dir)
        )

    return wrapper


PARSED_TIME_SQL = r"""
CASE WHEN regexp_matches(event_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
     THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') END
"""
EXACT_PRICE_SQL = "try_cast(price::VARCHAR AS DECIMAL(18, 2))"
METRIC_NAMES_SQL = ", ".join(METRICS)
METRIC_COUNTS_SQL = """
count(*) FILTER (event_type = 'view') AS num_views,
count(*) FILTER (event_type = 'cart') AS num_carts,
count(*) FILTER (event_type = 'remove_from_cart') AS num_remove_from_carts,
count(*) FILTER (event_type = 'purchase') AS num_purchases,
count(event_type) AS num_events
"""

# Events with a parsed timestamp and decimal price; ``paid`` is that price for purchases, else null.
EVENTS_SQL = f"""(
SELECT *, ts::DATE AS date, strftime(ts, '%Y-%m') AS month,
       CASE WHEN event_type = 'purchase' THEN amount END AS paid
FROM (SELECT *, {PARSED_TIME_SQL} AS ts, {EXACT_PRICE_SQL} AS amount FROM shop_events)
)"""
PURCHASES_SQL = f"(SELECT * FROM {EVENTS_SQL} WHERE event_type = 'purchase')"
