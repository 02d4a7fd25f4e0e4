"""Bot detection and the impact of bots on activity metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import bots
from tillscope.queries.common import EVENTS_SQL, METRIC_COUNTS_SQL
from tillscope.sources.tables import read_in_small_splits, load_events

USER_ACTIONS_SQL = f"""(
SELECT * FROM {EVENTS_SQL} WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
)"""

BURST_MINUTES_SQL = f"""
SELECT user_id, date_trunc('minute', ts) AS minute_start, count(*) AS num_events,
       count(*) FILTER (event_type = 'purchase') AS num_purchases
FROM {USER_ACTIONS_SQL} GROUP BY 1, 2 HAVING count(*) >= 30
"""


def leader_bot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event rate, active hours, longest gap, days seen and purchases for daily top users."""
    return bots.leader_bot_check(load_events(spark, data_dir))


LEADER_BOT_CHECK_SQL = f"""
WITH actions AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY user_id, date ORDER BY ts))::BIGINT AS pause
    FROM {USER_ACTIONS_SQL}
)
SELECT date, user_id, count(*) AS num_events, count(*) / 1440 AS events_per_minute,
       count(DISTINCT hour(ts)) AS active_hours, max(pause) AS longest_pause_seconds,
       count(*) OVER lifetime AS days_seen,
       (sum(count(*) FILTER (event_type = 'purchase')) OVER lifetime)::BIGINT AS total_purchases
FROM actions GROUP BY date, user_id
WINDOW lifetime AS (PARTITION BY user_id)
QUALIFY rank() OVER (PARTITION BY date ORDER BY count(*) DESC) = 1
"""


def activity_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity counts, excluding users who ever hit the per-minute burst threshold."""
    return bots.activity_without_bots(load_events(spark, data_dir))


ACTIVITY_WITHOUT_BOTS_SQL = f"""
WITH marked AS (
    SELECT date, bot, event_type AS any_type, CASE WHEN bot IS NULL THEN any_type END AS event_type
    FROM {EVENTS_SQL}
    LEFT JOIN (SELECT DISTINCT user_id AS bot FROM ({BURST_MINUTES_SQL})) ON user_id = bot
)
SELECT date, {METRIC_COUNTS_SQL}, count(any_type) FILTER (bot IS NOT NULL) AS bot_events,
       count(DISTINCT bot) AS bot_users
FROM marked GROUP BY date
"""


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user bot scores from event rate, active hours, timing and browsing patterns."""
    return bots.bot_scores(read_in_small_splits(load_events, spark, data_dir))
