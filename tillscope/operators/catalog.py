"""Catalogue analytics derived from the event log: brands, category hierarchy and prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    split,
    when,
)

from tillscope.functions.metrics import count_type, sum_columns
from tillscope.functions.time import date_of, month_of
from tillscope.operators.popularity import TOP_BRANDS
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.operators.ranking import most_frequent, top_overall
from tillscope.workspace import materialize


def popular_brands_backfilled(events: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """Return the top ``k`` brands by purchase count after backfilling missing brands.

    A null brand is filled with the product's most frequent brand across all event types.
    ``filled_count`` is the number of purchases attributed to a brand by the backfill.
    """
    product_brand_counts = materialize(
        events.filter(col("product_id").isNotNull())
        .groupBy("product_id", "brand")
        .agg(count("*").alias("num_rows"), count_type("purchase"))
    )
    num_purchases = col("num_purchases")
    original_counts = product_brand_counts.select(
        "brand", num_purchases.alias("purchase_count"), lit(0).alias("filled_count")
    )
    null_brand_purchases = F.sum(when(isnull("brand"), num_purchases))
    backfilled_counts = product_brand_counts.groupBy("product_id").agg(
        most_frequent("brand", "num_rows").alias("brand"),
        null_brand_purchases.alias("purchase_count"),
        null_brand_purchases.alias("filled_count"),
    )
    brand_totals = (
        original_counts.unionByName(backfilled_counts.drop("product_id"))
        .filter(col("brand").isNotNull() & (col("purchase_count") > 0))
        .groupBy("brand")
        .agg(*sum_columns(["purchase_count", "filled_count"]))
    )
    return top_overall(brand_totals, "purchase_count", "brand", k)


def category_turnover_rollup(events: DataFrame) -> DataFrame:
    """Roll up monthly purchases, buyers and turnover to each level of the dotted category path.

    Depth 0 has a null path and holds the grand total, including uncategorised purchases.
    """
    segments = split("category_code", r"\.")
    depths = sequence(lit(0), coalesce(array_size(segments), lit(0)))
    path = when(col("depth") > 0, array_join(F.slice(segments, 1, col("depth")), "."))
    return (
        purchases(events)
        .select(month_of(), "category_code", "user_id", "price")
        .withColumn("depth", explode(depths))
        .groupBy(
            "month",
            col("depth").cast("long").alias("depth"),
            path.alias("category_path"),
        )
        .agg(
            count("*").alias("num_purchases"),
            count_distinct("user_id").alias("buyers"),
            F.sum("price").alias("turnover"),
        )
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2), with the purchase count per period.

    The daily price is the most frequent positive price, which filters out coupons and typos.
    ``valid_to`` is exclusive, and null for the current period. Events are aggregated to one row
    per product and date before sorting, so window size does not depend on event volume.
    """
    product_window = Window.partitionBy("product_id").orderBy("date")
    is_unchanged = col("price") == lag("price").over(product_window)
    periods = (
        filter_timestamped_events(events, "product_id")
        .filter(col("price") > 0)
        .groupBy("product_id", date_of(), "price")
        .agg(count("*").alias("num_rows"), count_type("purchase"))
        .groupBy("product_id", "date")
        .agg(
            most_frequent("price", "num_rows").alias("price"),
            *sum_columns(["num_purchases"])
        )
        .withColumn("change", when(is_unchanged, None).otherwise(col("date")))
        .withColumn("valid_from", F.max("change").over(product_window))
        .groupBy("product_id", "valid_from", "price")
        .agg(*sum_columns(["num_purchases"]))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    return periods.select(
        "product_id", "valid_from", valid_to.alias("valid_to"), "price", "num_purchases"
    )
