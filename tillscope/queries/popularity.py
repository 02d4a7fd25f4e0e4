"""Queries for best-selling products, brands and categories."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import popularity
from tillscope.queries.common import PURCHASES_SQL
from tillscope.schema import DIMENSIONS
from tillscope.sources.tables import load_events


def _monthly_counts_sql(dimension: str) -> str:
    return f"""
    SELECT count(product_id) AS purchase_count, {dimension}, month
    FROM {PURCHASES_SQL} WHERE {dimension} IS NOT NULL GROUP BY {dimension}, month
    """


def _monthly_ranks_sql(dimension: str) -> str:
    return f"""
    SELECT purchase_count, {dimension},
           rank() OVER (PARTITION BY month ORDER BY purchase_count DESC) AS rank, month
    FROM ({_monthly_counts_sql(dimension)})
    """


def _overall_order_sql(dimension: str) -> str:
    return f"""
    SELECT sum(purchase_count)::BIGINT AS purchase_count, {dimension}
    FROM ({_monthly_counts_sql(dimension)}) GROUP BY 2 ORDER BY 1 DESC, 2
    """


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the product, brand and category columns."""
    return popularity.null_counts(load_events(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM shop_events"
    for name in DIMENSIONS
)


def purchases_by_month_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by month and product."""
    return popularity.purchases_by_month(load_events(spark, data_dir), "product_id")


PURCHASES_BY_MONTH_PRODUCT_SQL = _monthly_counts_sql("product_id")


def purchases_by_month_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by month and brand."""
    return popularity.purchases_by_month(load_events(spark, data_dir), "brand")


PURCHASES_BY_MONTH_BRAND_SQL = _monthly_counts_sql("brand")


def purchases_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by month and category."""
    return popularity.purchases_by_month(load_events(spark, data_dir), "category_code")


PURCHASES_BY_MONTH_CATEGORY_SQL = _monthly_counts_sql("category_code")


def popular_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most purchased products per month, including ties."""
    return popularity.popular_products_by_month(load_events(spark, data_dir))


POPULAR_PRODUCTS_BY_MONTH_SQL = f"{_monthly_ranks_sql('product_id')} QUALIFY rank <= 50"


def popular_brands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most purchased brands per month, including ties."""
    return popularity.popular_brands_by_month(load_events(spark, data_dir))


POPULAR_BRANDS_BY_MONTH_SQL = f"{_monthly_ranks_sql('brand')} QUALIFY rank <= 20"


def popular_categories_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most purchased categories per month, including ties."""
    return popularity.popular_categories_by_month(load_events(spark, data_dir))


POPULAR_CATEGORIES_BY_MONTH_SQL = (
    f"{_monthly_ranks_sql('category_code')} QUALIFY rank <= 10"
)


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most purchased products overall."""
    return popularity.popular_products(load_events(spark, data_dir))


POPULAR_PRODUCTS_SQL = f"{_overall_order_sql('product_id')} LIMIT 50"


def popular_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most purchased brands overall."""
    return popularity.popular_brands(load_events(spark, data_dir))


POPULAR_BRANDS_SQL = f"{_overall_order_sql('brand')} LIMIT 20"


def popular_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most purchased categories overall."""
    return popularity.popular_categories(load_events(spark, data_dir))


POPULAR_CATEGORIES_SQL = f"{_overall_order_sql('category_code')} LIMIT 10"


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that entered, stayed in or left each month's top 50."""
    return popularity.rank_movers(load_events(spark, data_dir))


RANK_MOVERS_SQL = f"""
WITH this_month AS (
    SELECT month, product_id, rank FROM ({_monthly_ranks_sql("product_id")}) WHERE month IS NOT NULL
),
month_before AS (
    SELECT strftime(strptime(month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m') AS month,
           product_id, rank AS previous_rank
    FROM this_month
)
SELECT month, product_id, rank, previous_rank,
       CASE WHEN rank <= 50 AND previous_rank <= 50 THEN 'stayed'
            WHEN rank <= 50 THEN 'entered' ELSE 'left' END AS movement
FROM this_month FULL JOIN month_before USING (month, product_id)
WHERE (rank <= 50 OR previous_rank <= 50)
  AND month IN (SELECT month FROM this_month INTERSECT SELECT month FROM month_before)
"""
