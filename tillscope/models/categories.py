"""Predict a product's category by weighted voting among similar products.

Other products vote with their known category: those viewed just before or after it, and those
with the same brand or a similar price. A product's own label is excluded from every count used
to predict it (leave-one-out), so accuracy can be measured on labeled products without leakage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    floor,
    inline,
    lit,
    log2,
    row_number,
    struct,
    when,
)

from tillscope.functions.metrics import sum_columns
from tillscope.operators.joins import null_safe_join
from tillscope.operators.journeys import count_view_transitions
from tillscope.operators.ranking import most_frequent
from tillscope.workspace import materialize

# Weight of a unanimous vote from each type of peer group.
VOTE_WEIGHTS = {
    "browsing": 2.0,
    "brand_and_price": 1.0,
    "brand": 1.0,
    "price": 0.3,
    "any": 0.01,
}


def _build_product_profiles(events: DataFrame) -> DataFrame:
    """Return each product's most frequent category, brand and log2 price band."""
    price_band = (
        floor(log2(when(col("price") > 0, col("price")))).cast("string").alias("band")
    )
    attributes = ["category_code", "brand", "band"]

    def most_frequent_value(attribute: str) -> Column:
        return most_frequent(
            when(col("trait") == attribute, col("value")), "count"
        ).alias(attribute)

    return (
        events.filter(col("product_id").isNotNull())
        .groupBy("product_id", "category_code", "brand", price_band)
        .count()
        .unpivot(["product_id", "count"], attributes, "trait", "value")
        .groupBy("product_id", "trait", "value")
        .agg(*sum_columns(["count"]))
        .groupBy("product_id")
        .agg(*map(most_frequent_value, attributes))
        .withColumnRenamed("category_code", "known_category")
    )


def _assign_peer_groups(products: DataFrame) -> DataFrame:
    """Return one row per product and peer group it belongs to."""
    group_exprs = {
        "brand_and_price": concat("band", lit(" "), "brand"),
        "brand": col("brand"),
        "price": col("band"),
        "any": lit(""),
    }
    return (
        products.withColumns(group_exprs)
        .unpivot(["product_id", "known_category"], list(group_exprs), "peers", "group")
        .filter(col("group").isNotNull())
    )


def _compute_peer_votes(products: DataFrame) -> DataFrame:
    """Return the leave-one-out top category and its vote share per product and peer group.

    Excluding one product can only promote the runner-up, so two categories per group suffice.
    """
    group_keys = ["peers", "group"]
    members = _assign_peer_groups(products)
    counts = (
        members.dropna(subset="known_category")
        .groupBy(*group_keys, "known_category")
        .count()
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("count"), "known_category"
    )
    top_categories = (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .withColumnRenamed("known_category", "category")
        .join(
            counts.groupBy(*group_keys).agg(F.sum("count").alias("voters")), group_keys
        )
    )
    votes = col("count") - col("category").eqNullSafe(col("known_category")).cast("int")
    total_votes = col("voters") - col("known_category").isNotNull().cast("int")
    return (
        null_safe_join(members, top_categories, group_keys)
        .withColumn("share", votes / (total_votes + 1))
        .filter(col("share") > 0)
        .groupBy("product_id", "peers")
        .agg(
            most_frequent("category", "share").alias("category"),
            F.max("share").alias("share"),
        )
    )


def _compute_browsing_votes(products: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each category's share among the products viewed just before or after a product."""
    bidirectional_edges = array(
        struct(col("source").alias("product_id"), col("target").alias("neighbour")),
        struct(col("target").alias("product_id"), col("source").alias("neighbour")),
    )
    labels = (
        products.select("product_id", "known_category")
        .dropna()
        .toDF("neighbour", "category")
    )
    counts = materialize(
        null_safe_join(
            transitions.select(inline(bidirectional_edges), "weight"),
            labels,
            ["neighbour"],
        )
        .groupBy("product_id", "category")
        .agg(F.sum("weight").alias("votes"))
    )
    totals = counts.groupBy("product_id").agg(F.sum("votes").alias("voters"))
    share = col("votes") / (col("voters") + 1)
    return null_safe_join(counts, totals, ["product_id"]).select(
        "product_id", lit("browsing").alias("peers"), "category", share.alias("share")
    )


def predict_categories(events: DataFrame) -> DataFrame:
    """Every product with its ``known_category``, if any, and its ``predicted_category``."""
    products = materialize(_build_product_profiles(events))
    votes = _compute_peer_votes(products).unionByName(
        _compute_browsing_votes(products, count_view_transitions(events))
    )
    weight = coalesce(*(when(col("peers") == p, w) for p, w in VOTE_WEIGHTS.items()))
    predictions = (
        votes.groupBy("product_id", "category")
        .agg(F.sum((weight * col("share")).cast("decimal(18,12)")).alias("support"))
        .groupBy("product_id")
        .agg(most_frequent("category", "support").alias("predicted_category"))
    )
    return products.select("product_id", "known_category").join(
        predictions, "product_id", "left"
    )
