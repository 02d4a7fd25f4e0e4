"""Queries for sessionization, conversion funnels and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import journeys
from tillscope.queries.bots import USER_ACTIONS_SQL
from tillscope.queries.common import EVENTS_SQL, cast_amounts_to_double
from tillscope.sources.tables import load_events

JOURNEY_STEPS_SQL = f"""(
SELECT * FROM {EVENTS_SQL}
WHERE ts IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
)"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and spending per user visit, using a 30-minute inactivity timeout."""
    return cast_amounts_to_double(journeys.user_visits(load_events(spark, data_dir)))


USER_VISITS_SQL = f"""
WITH paused AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS pause
    FROM {USER_ACTIONS_SQL}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM paused
)
SELECT user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS num_events,
       count(DISTINCT product_id) AS num_products,
       count(*) FILTER (event_type = 'purchase') AS num_purchases, sum(paid)::DOUBLE AS spending
FROM numbered GROUP BY user_id, visit
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and conversion rates for the view, cart and purchase funnel."""
    return journeys.conversion_funnel(load_events(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
WITH after_view AS (
    SELECT *, min(ts) FILTER (event_type = 'view')
                      OVER (PARTITION BY user_session, product_id) AS view_time
    FROM {JOURNEY_STEPS_SQL} QUALIFY ts >= view_time
),
journeys AS (
    SELECT view_time::DATE AS date, min(ts) FILTER (event_type = 'cart') AS cart_time,
           max(ts) FILTER (event_type = 'purchase') AS purchase_time
    FROM after_view GROUP BY user_session, product_id, view_time
)
SELECT date, count(*) AS viewed, count(cart_time) AS carted,
       count(*) FILTER (purchase_time >= cart_time) AS purchased,
       count(purchase_time) - purchased AS bought_directly,
       carted / viewed AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate
FROM journeys GROUP BY date
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-hour cart conversions, removals, abandonments and abandoned value per product."""
    return cast_amounts_to_double(
        journeys.abandoned_carts(load_events(spark, data_dir))
    )


ABANDONED_CARTS_SQL = f"""
WITH actions AS (
    SELECT * FROM {EVENTS_SQL}
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
),
fates AS (
    SELECT product_id, amount, (
        SELECT min(o.event_type) FROM actions o
        WHERE o.user_id = c.user_id AND o.product_id = c.product_id
          AND o.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
          AND o.event_type IN ('purchase', 'remove_from_cart')
    ) AS outcome
    FROM actions c WHERE event_type = 'cart'
)
SELECT product_id, count(*) AS carts, count(*) FILTER (outcome = 'purchase') AS converted,
       count(*) FILTER (outcome = 'remove_from_cart') AS removed,
       count(*) FILTER (outcome IS NULL) AS abandoned,
       (sum(amount) FILTER (outcome IS NULL))::DOUBLE AS abandoned_value
FROM fates GROUP BY product_id
"""
