"""Best-selling products, brands and categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    when,
)

from tillscope.functions.time import month_of, month_start
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.operators.ranking import rank_counts, top_overall, top_with_ties
from tillscope.schema import DIMENSIONS
from tillscope.workspace import materialize

# Default top-k size for each best-seller ranking.
TOP_PRODUCTS = 50
TOP_BRANDS = 20
TOP_CATEGORIES = 10


def null_counts(events: DataFrame, columns: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Count nulls per column across all event types. Null values are excluded from rankings."""
    counts = events.agg(*(count_if(isnull(name)).alias(name) for name in columns))
    return counts.unpivot([], list(columns), "column_name", "null_count")


def _count_purchases(events: DataFrame, dimension: str, *periods: Column) -> DataFrame:
    """Count purchases with a non-null product id, so a brand or category can have a count of 0."""
    counts = (
        purchases(events)
        .filter(col(dimension).isNotNull())
        .groupBy(dimension, *periods)
        .agg(count("product_id").alias("purchase_count"))
    )
    return counts.select("purchase_count", *counts.columns[:-1])


def purchases_by_month(events: DataFrame, dimension: str) -> DataFrame:
    """Count purchases per month and non-null dimension value. Strings are compared exactly."""
    return _count_purchases(events, dimension, month_of())


def rank_monthly_purchases(counts: DataFrame, dimension: str, k: int) -> DataFrame:
    """Rank purchase counts within each month and keep the values with rank ``k`` or better."""
    ranked = top_with_ties(counts, "month", "purchase_count", k)
    return ranked.select("purchase_count", dimension, "rank", "month")


def best_sellers_by_month(events: DataFrame, dimension: str, k: int) -> DataFrame:
    """Return each month's values with rank ``k`` or better; ties can yield more than ``k`` rows."""
    return rank_monthly_purchases(purchases_by_month(events, dimension), dimension, k)


def best_sellers(events: DataFrame, dimension: str, k: int) -> DataFrame:
    """Return the ``k`` most purchased values overall, breaking ties by ascending value."""
    return top_overall(
        _count_purchases(events, dimension), "purchase_count", dimension, k
    )


def popular_products_by_month(events: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return each month's most purchased products, including ties."""
    return best_sellers_by_month(events, "product_id", k)


def popular_brands_by_month(events: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """Return each month's most purchased brands, including ties."""
    return best_sellers_by_month(events, "brand", k)


def popular_categories_by_month(
    events: DataFrame, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each month's most purchased categories, including ties."""
    return best_sellers_by_month(events, "category_code", k)


def popular_products(events: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the most purchased products overall."""
    return best_sellers(events, "product_id", k)


def popular_brands(events: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """Return the most purchased brands overall."""
    return best_sellers(events, "brand", k)


def popular_categories(events: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the most purchased categories overall."""
    return best_sellers(events, "category_code", k)


def rank_movers(events: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return products that ``entered``, ``stayed`` in or ``left`` the top ``k`` month over month.

    Both ranks are reported even when they exceed ``k``, and are null for a month in which the
    product was not bought. A month is compared only if it and the previous month have purchases.
    """
    counts = materialize(
        _count_purchases(filter_timestamped_events(events), "product_id", month_start())
    )
    ranks = rank_counts(counts, "month", "purchase_count")
    next_month = add_months("month", 1).alias("month")
    months = counts.select("month").distinct()
    comparable_months = months.intersect(months.select(next_month))

    current = ranks.select("month", "product_id", "rank")
    previous = ranks.select(
        next_month, "product_id", col("rank").alias("previous_rank")
    )
    is_top_k = col("rank") <= k
    was_top_k = col("previous_rank") <= k
    movement = (
        when(is_top_k & was_top_k, "stayed").when(is_top_k, "entered").otherwise("left")
    )
    return (
        current.join(previous, ["month", "product_id"], "full")
        .filter(is_top_k | was_top_k)
        .join(
            broadcast(comparable_months), "month", "left_semi"
        )  # one row per calendar month
        .withColumns({"month": month_of("month"), "movement": movement})
    )
