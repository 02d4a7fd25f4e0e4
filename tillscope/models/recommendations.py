"""Recommend the products that each buyer is likely to purchase next.

A buyer's affinity for a category is its share of their total interaction weight. A product's
score blends two purchase probabilities: the category affinity times the product's share of sales
within that category, and the product's share of sales in the whole shop.

Within a category, the score decreases with sales rank, so a buyer's best products are all near
the top of either a preferred category's ranking or the global ranking. Reading the first
``k + owned`` positions of each ranking yields the exact top ``k`` without scoring every product
for every buyer.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tillscope.functions.metrics import count_type, is_event_type, sum_columns
from tillscope.functions.time import date_of
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.operators.ranking import most_frequent, with_preceding_total
from tillscope.workspace import materialize_in_small_tasks, materialize

# Implicit feedback weight per event type. Only the maximum per user and product is used.
INTERACTION_WEIGHTS = {"view": 1.0, "cart": 2.0, "purchase": 3.0}

_GLOBAL_RANKING = "shop"
_PAGE_SIZE = 10_000
_POSITIONS_PER_TASK = 500_000
# Few buyers have purchased more than this many products from a single ranking.
_TYPICAL_MAX_OWNED = 100


def _aggregate_interactions(history: DataFrame) -> DataFrame:
    weight = coalesce(
        *(
            when(is_event_type(event_type), w)
            for event_type, w in INTERACTION_WEIGHTS.items()
        )
    )
    return (
        history.filter(is_event_type(*INTERACTION_WEIGHTS))
        .groupBy("user_id", "product_id")
        .agg(F.max(weight).alias("interest"), count_type("purchase"))
    )


def _build_ranking_entries(history: DataFrame) -> DataFrame:
    """Return each product's sales twice: for the global ranking and for its category ranking."""
    products = (
        history.groupBy("product_id", "category_code")
        .agg(count("*").alias("num_rows"), count_type("purchase"))
        .groupBy("product_id")
        .agg(
            most_frequent("category_code", "num_rows").alias("category"),
            F.sum("num_purchases").alias("sales"),
        )
    )
    ranking_ids = array(
        lit(_GLOBAL_RANKING), concat_ws(":", lit("category"), "category")
    )
    return products.select("product_id", "sales", explode(ranking_ids).alias("chart"))


def _rank_products(entries: DataFrame) -> DataFrame:
    """Return each sold product's zero-based position and share of sales in each ranking."""
    sold_products = entries.filter(col("sales") > 0)
    ranked = with_preceding_total(
        sold_products, "chart", [desc("sales"), "product_id"], lit(1)
    )
    totals = sold_products.groupBy("chart").agg(F.sum("sales").alias("total"))
    return null_safe_join(ranked, totals, ["chart"]).select(
        "chart",
        col("preceding").alias("place"),
        "product_id",
        (col("sales") / col("total")).alias("chart_share"),
        "sales",
    )


def _compute_affinities(interactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute affinity (``taste``) and products purchased (``owned``) per buyer and ranking."""
    interaction_totals = materialize(
        null_safe_join(interactions, entries, ["product_id"])
        .groupBy("user_id", "chart")
        .agg(
            *sum_columns(["interest"]),
            count_if(col("num_purchases") > 0).alias("owned"),
        )
    )
    is_global = col("chart") == _GLOBAL_RANKING
    buyers = interaction_totals.filter(is_global & (col("owned") > 0)).select(
        "user_id", col("interest").alias("all_interest")
    )
    affinity = when(is_global, 0.0).otherwise(col("interest") / col("all_interest"))
    return null_safe_join(interaction_totals, buyers, ["user_id"]).select(
        "user_id", "chart", "owned", affinity.alias("taste")
    )


def _generate_candidate_positions(affinities: DataFrame, k: int) -> DataFrame:
    """Generate the first ``k + owned`` positions per buyer and ranking.

    Long ranges, such as a reseller's, are repartitioned by page to avoid skew. Positions are
    counted first, as Spark would otherwise size the tasks by the much smaller ``affinities``.
    """
    last_position = col("owned") + k - 1
    num_positions = affinities.select(F.sum(last_position + 1)).first()[0] or 0
    num_partitions = max(
        num_positions // _POSITIONS_PER_TASK + 1,
        affinities.sparkSession.sparkContext.defaultParallelism,
    )
    page_positions = sequence(
        "page", least(col("page") + _PAGE_SIZE - 1, last_position)
    )
    return (
        affinities.withColumn(
            "page", explode(sequence(lit(0), last_position, lit(_PAGE_SIZE)))
        )
        .repartition(num_partitions, "user_id", "chart", "page")
        .select("user_id", "chart", "taste", explode(page_positions).alias("place"))
    )


def _join_ranked_products(
    positions: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Join each candidate position to the product ranked there.

    All buyers share the same top positions, which would be hot keys in a shuffle. Materialized
    separately, those rows can still be broadcast when the full rankings are far too large.
    """
    join_keys = ["chart", "place"]
    is_top = col("place") < k + _TYPICAL_MAX_OWNED
    top_candidates = null_safe_join(
        positions.filter(is_top), materialize(rankings.filter(is_top)), join_keys
    )
    return top_candidates.unionByName(
        null_safe_join(positions.filter(~is_top), rankings, join_keys)
    )


def recommend_products(
    events: DataFrame, cutoff: date, k: int = 10, affinity_weight: float = 0.5
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each user who bought before ``cutoff``.

    Only products with at least one purchase before ``cutoff`` are recommended.
    """
    history = filter_timestamped_events(events, "user_id", "product_id").filter(
        date_of() < cutoff
    )
    return materialize_in_small_tasks(
        lambda df: _get_top_recommendations(df, k, affinity_weight), history
    )


def _get_top_recommendations(
    history: DataFrame, k: int, affinity_weight: float
) -> DataFrame:
    interactions = materialize(_aggregate_interactions(history))
    entries = materialize(_build_ranking_entries(history))

    total_sales = (
        entries.filter(col("chart") == _GLOBAL_RANKING)
        .select(F.sum("sales"))
        .first()[0]
    )
    affinity_score = col("taste") * col("chart_share")
    score = affinity_weight * affinity_score + (1 - affinity_weight) * col(
        "sales"
    ) / lit(total_sales)
    positions = _generate_candidate_positions(
        materialize(_compute_affinities(interactions, entries)), k
    )
    already_purchased = interactions.filter(col("num_purchases") > 0)
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        _join_ranked_products(positions, materialize(_rank_products(entries)), k)
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(already_purchased, ["user_id", "product_id"], "left_anti")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select("user_id", col("position").cast("long"), "product_id", "score")
    )
