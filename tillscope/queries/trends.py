"""Queries for daily trends, anomalies, logging gaps and promotions."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.models import promotions
from tillscope.operators import gaps, trends
from tillscope.queries.activity import EVENTS_BY_DAY_SQL
from tillscope.queries.common import (
    EVENTS_SQL,
    METRIC_NAMES_SQL,
    cast_amounts_to_double,
)
from tillscope.sources.tables import load_events


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily users, buyers, conversion, week-over-week change and month-to-date turnover."""
    return cast_amounts_to_double(trends.daily_scorecard(load_events(spark, data_dir)))


DAILY_SCORECARD_SQL = f"""
WITH days AS (
    SELECT date, month, count(DISTINCT user_id) AS active_users, sum(paid) AS amount,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
    FROM {EVENTS_SQL} WHERE ts IS NOT NULL GROUP BY date, month
)
SELECT d.date, d.active_users, d.buyers, d.amount::DOUBLE AS turnover,
       (sum(d.amount) OVER (PARTITION BY d.month ORDER BY d.date))::DOUBLE AS month_to_date,
       d.buyers / nullif(d.active_users, 0) AS buyer_rate,
       d.amount::DOUBLE / nullif(w.amount::DOUBLE, 0) AS week_ratio
FROM days d LEFT JOIN days w ON w.date = d.date - 7
"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a metric is at least double or at most half its trailing 14-day median."""
    return trends.daily_anomalies(load_events(spark, data_dir))


DAILY_ANOMALIES_SQL = f"""
WITH days AS (
    FROM ({EVENTS_BY_DAY_SQL}) UNPIVOT (value FOR metric IN ({METRIC_NAMES_SQL}))
    WHERE date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days
),
baselines AS (
    SELECT metric, c.date, median(value)::DOUBLE AS baseline
    FROM calendar c JOIN days d ON d.date BETWEEN c.date - 14 AND c.date - 1
    GROUP BY metric, c.date HAVING count(*) >= 7
)
SELECT *, CASE WHEN value > baseline THEN 'surge' ELSE 'drop' END AS kind
FROM (
    SELECT metric, date, coalesce(value, 0) AS value, baseline
    FROM baselines LEFT JOIN days USING (metric, date)
)
WHERE baseline > 0 AND (value >= 2 * baseline OR 2 * value <= baseline)
"""


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date ranges where one event type is underreported while others are still logged."""
    return gaps.detect_logging_gaps(load_events(spark, data_dir))


LOGGING_GAPS_SQL = f"""
WITH days AS (
    SELECT metric, date, recorded, avg(recorded) OVER (PARTITION BY metric) AS mean
    FROM ({EVENTS_BY_DAY_SQL}) UNPIVOT (recorded FOR metric IN ({METRIC_NAMES_SQL}))
    WHERE date IS NOT NULL AND metric <> 'num_events'
),
levels AS (
    SELECT *, greatest(least(list_max(others), 1), list_median(others)) AS level
    FROM (SELECT d.*, list(o.recorded / o.mean ORDER BY o.metric) AS others
          FROM days d JOIN days o ON o.date = d.date AND o.metric <> d.metric
          WHERE d.mean > 0 AND o.mean > 0 GROUP BY ALL)
),
rated AS (
    SELECT *, CASE WHEN level <= 1.5 THEN level * mean ELSE greatest(mean, level * (
        SELECT median(per_level) FROM (
            SELECT p.recorded / p.level AS per_level FROM levels p
            WHERE p.metric = d.metric AND p.date <> d.date AND p.level > 0
            ORDER BY list_max([abs(sqrt(pair[1]) - sqrt(pair[2]))
                               FOR pair IN list_zip(p.others, d.others)]), p.date
            LIMIT 3))) END AS expected
    FROM levels d
),
marked AS (
    SELECT *, recorded < 0.3 * expected AS is_low,
           lag(recorded < 0.3 * expected) OVER days AND date - lag(date) OVER days <= 8 AS goes_on,
           median(2 * abs(sqrt(expected + 0.375) - sqrt(recorded + 0.375)))
               OVER (PARTITION BY metric) AS usual
    FROM rated WINDOW days AS (PARTITION BY metric ORDER BY date)
),
runs AS (
    SELECT metric, first_date, max(date) AS last_date, sum(recorded)::BIGINT AS recorded,
           sum(expected) AS expected, greatest(1.4826 * usual, 1) AS deviation
    FROM (SELECT *, max(date) FILTER (goes_on IS NOT TRUE)
                              OVER (PARTITION BY metric ORDER BY date) AS first_date FROM marked)
    WHERE is_low GROUP BY metric, first_date, usual
)
SELECT * EXCLUDE (deviation) FROM runs
WHERE 2 * (sqrt(expected + 0.375) - sqrt(recorded + 0.375)) >= 5 * deviation
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active user counts and new users for each day."""
    return trends.rolling_active_users(load_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM {EVENTS_SQL} WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT d.date,
       count(DISTINCT user_id) FILTER (s.date = d.date) AS users_1d,
       count(DISTINCT user_id) FILTER (s.date > d.date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (first_date = d.date) AS new_users
FROM (SELECT DISTINCT date FROM seen) d JOIN seen s ON s.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date
"""


def promotion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect promotions as date ranges with buyer counts far above the weekday baseline."""
    return promotions.detect_promotions(load_events(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's turnover uplift per category, net of postponed purchases."""
    return promotions.estimate_promotion_effect(load_events(spark, data_dir))
