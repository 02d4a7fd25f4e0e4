"""Queries on brands, categories, prices and product relationships."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.models import price_response as pricing
from tillscope.operators import baskets, catalog, journeys, pagerank
from tillscope.queries.common import EVENTS_SQL, PURCHASES_SQL, cast_amounts_to_double
from tillscope.sources.tables import load_events


def popular_brands_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 brands after backfilling null brands from the product's other events."""
    return catalog.popular_brands_backfilled(load_events(spark, data_dir))


POPULAR_BRANDS_BACKFILLED_SQL = f"""
WITH usual AS (
    SELECT product_id, brand AS usual_brand FROM shop_events WHERE brand IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, brand) = 1
)
SELECT coalesce(brand, usual_brand) AS brand, count(*) AS purchase_count,
       count(*) - count(brand) AS filled_count
FROM {PURCHASES_SQL} JOIN usual USING (product_id) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""


def category_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly purchases, buyers and turnover to every level of the category hierarchy."""
    return cast_amounts_to_double(
        catalog.category_turnover_rollup(load_events(spark, data_dir))
    )


CATEGORY_TURNOVER_ROLLUP_SQL = f"""
WITH split AS (SELECT *, string_split(category_code, '.') AS segments FROM {PURCHASES_SQL}),
levels AS (SELECT *, unnest(range(coalesce(len(segments), 0) + 1)) AS depth FROM split)
SELECT month, depth,
       CASE WHEN depth > 0 THEN array_to_string(segments[:depth], '.') END AS category_path,
       count(*) AS num_purchases, count(DISTINCT user_id) AS buyers, sum(paid)::DOUBLE AS turnover
FROM levels GROUP BY 1, 2, 3
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history (SCD Type 2) with purchase counts per period."""
    return cast_amounts_to_double(catalog.price_history(load_events(spark, data_dir)))


PRICE_HISTORY_SQL = f"""
WITH quotes AS (
    SELECT product_id, date, amount, count(*) AS seen, count(paid) AS bought FROM {EVENTS_SQL}
    WHERE ts IS NOT NULL AND product_id IS NOT NULL AND amount > 0 GROUP BY 1, 2, 3
),
days AS (
    SELECT product_id, date, first(amount ORDER BY seen DESC, amount) AS usual,
           sum(bought) AS bought
    FROM quotes GROUP BY 1, 2
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
              - row_number() OVER (PARTITION BY product_id, usual ORDER BY date) AS run
    FROM days
)
SELECT product_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY product_id ORDER BY min(date)) AS valid_to,
       usual::DOUBLE AS price, sum(bought)::BIGINT AS num_purchases
FROM runs GROUP BY product_id, usual, run
"""


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price sensitivity of purchases per view by category, within products and days."""
    return pricing.price_response(load_events(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand-to-brand transition rates per category, including same-brand repurchases."""
    return journeys.brand_switching(load_events(spark, data_dir))


BRAND_SWITCHING_SQL = f"""
WITH steps AS (
    SELECT user_id, category_code, brand AS to_brand,
           lag(brand) OVER (PARTITION BY user_id, category_code ORDER BY ts, brand) AS from_brand
    FROM (SELECT DISTINCT user_id, category_code, ts, brand FROM {PURCHASES_SQL})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT category_code, from_brand, to_brand, count(*) AS moves, count(DISTINCT user_id) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY category_code, from_brand) AS share
FROM steps WHERE from_brand IS NOT NULL GROUP BY 1, 2, 3
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased in the same session, with their lift."""
    return baskets.bought_together(load_events(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM {PURCHASES_SQL} WHERE user_session IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT user_session) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the browsing transition graph."""
    return pagerank.product_pagerank(load_events(spark, data_dir))
