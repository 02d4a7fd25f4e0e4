"""Market basket analysis: products frequently bought together.

Generating all pairs in a basket is quadratic, and a reseller's basket can contain most of the
catalogue, so this uses a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik,
2006). With baskets ordered by size, if two products share two baskets, the smaller one cannot be
either product's largest basket. Each product's largest basket can therefore be excluded from
candidate generation and checked afterwards for the candidate pairs only. The result is exact,
and the largest basket overall generates no candidates.

For baskets that are still large, looking up a rare product's other baskets is cheaper than
pairing it with every product. Products looked up this way are flagged ``followed``. If none of
those baskets contains another rare product from this basket, the product is also flagged
``alone`` and is paired only with non-rare products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillscope.functions.columns import all_not_null
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import purchases
from tillscope.workspace import materialize

BLOCK_SIZE = 512
# A product is rare in a basket if the basket size exceeds its basket count times this factor.
FOLLOWING_COST = 4


def _get_basket_items(events: DataFrame) -> DataFrame:
    valid_purchases = purchases(events).filter(
        all_not_null(["user_session", "product_id"])
    )
    return valid_purchases.select(
        col("user_session").alias("basket"), "product_id"
    ).distinct()


def _with_basket_size(items: DataFrame) -> DataFrame:
    return null_safe_join(
        items, items.groupBy("basket").agg(count("*").alias("size")), ["basket"]
    )


def _flag_sole_items(prefix_items: DataFrame, items: DataFrame) -> DataFrame:
    """Add the basket ``size`` and the ``followed`` and ``alone`` flags (see module docstring)."""
    is_rare = col("baskets") * FOLLOWING_COST < col("size")
    prefix_items = materialize(
        _with_basket_size(prefix_items).withColumn("followed", is_rare)
    )
    other_baskets = null_safe_join(
        prefix_items.filter("followed").select("basket", "product_id"),
        items.withColumnRenamed("basket", "other"),
        ["product_id"],
    ).filter(col("basket") != col("other"))
    overlaps = (
        other_baskets.groupBy("basket", "other").count().filter(col("count") >= 2)
    )
    cooccurring = (
        null_safe_join(other_baskets, overlaps, ["basket", "other"])
        .select("basket", "product_id")
        .distinct()
    )
    flagged = null_safe_join(
        prefix_items,
        cooccurring.withColumn("met", lit(True)),
        ["basket", "product_id"],
        "left",
    )
    return materialize(flagged.withColumn("alone", col("followed") & isnull("met")))


def candidate_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Return one row per candidate pair and basket, splitting large baskets into blocks."""
    num_blocks = ceil(col("size") / block_size)
    blocked_items = items.select(
        "basket",
        struct("product_id", "followed", "alone").alias("item"),
        pmod(xxhash64("product_id"), num_blocks).alias("own_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    left = blocked_items.filter(~col("item.alone")).toDF(
        "basket", "a", "block_a", "block_b"
    )
    right = blocked_items.toDF("basket", "b", "block_b", "block_a")
    a = col("a.product_id")
    b = col("b.product_id")
    # Use a sort-merge join: a broadcast join would keep all of a basket's block pairs in one task.
    return (
        left.join(right.hint("merge"), ["basket", "block_a", "block_b"])
        .filter(when(col("b.alone"), ~col("a.followed")).otherwise(a < b))
        .select(least(a, b).alias("product_a"), greatest(a, b).alias("product_b"))
    )


def bought_together(events: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift.

    A basket is the set of products bought in one session, with no size limit.
    """
    items = materialize(_get_basket_items(events))
    product_stats = materialize(
        _with_basket_size(items)
        .groupBy("product_id")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .filter(col("baskets") >= 2)
    )
    prefix_items = (
        null_safe_join(items, product_stats, ["product_id"])
        .filter(col("basket") != col("largest.basket"))
        .select("basket", "product_id", "baskets")
    )
    pairs = (
        candidate_pairs(_flag_sole_items(prefix_items, items), block_size)
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("pair_baskets"))
    )
    for side in "ab":
        side_stats = product_stats.toDF(
            f"product_{side}", f"baskets_{side}", f"largest_{side}"
        )
        pairs = null_safe_join(pairs, side_stats, [f"product_{side}"])

    # The prefix filter can miss one shared basket: the smaller of the two excluded baskets.
    a_is_smaller = col("largest_a") <= col("largest_b")
    probes = pairs.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "product_id": when(a_is_smaller, col("product_b")).otherwise(
                col("product_a")
            ),
        }
    )
    total_baskets = items.select(count_distinct("basket")).scalar()
    expected_count = col("baskets_a").cast("double") * col("baskets_b") / total_baskets
    return (
        null_safe_join(
            probes, items.withColumn("missed", lit(1)), ["basket", "product_id"], "left"
        )
        .withColumn("pair_baskets", col("pair_baskets") + zeroifnull("missed"))
        .filter(col("pair_baskets") >= 2)
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
        .withColumn("lift", col("pair_baskets") / expected_count)
    )
