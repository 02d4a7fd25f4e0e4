"""Sequential analyses of shopper behaviour: sessionization, funnels and cart abandonment.

The log can be heavily skewed by account or session, so no function here sorts all events of a
key. Events are first processed per time bucket, and only bucket summaries are passed downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillscope.functions.metrics import count_type, is_event_type, sum_columns
from tillscope.functions.money import amount_paid
from tillscope.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    from_seconds,
    time_slot,
    to_seconds,
)
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.workspace import materialize

JOURNEY_KEYS = ("user_session", "product_id")
CART_OUTCOMES = ("converted", "removed", "abandoned")


def user_visits(events: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's events into visits, splitting at gaps over ``max_gap`` seconds.

    Time buckets are ``max_gap`` wide, so a bucket never contains such a gap and each visit
    consists of whole buckets.
    """
    metric_columns = ["num_events", "num_products", "num_purchases", "spending"]
    rollup_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_columns(metric_columns),
    ]
    bucket_products = materialize(
        filter_timestamped_events(events, "user_id", "event_type")
        .select("*", to_seconds())
        .groupBy("user_id", time_slot("second", max_gap), "product_id")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("num_events"),
            count_type("purchase"),
            F.sum(amount_paid()).alias("spending"),
        )
        .withColumn("num_products", isnotnull("product_id").cast("int"))
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_visit = col("first") - lag("last").over(user_window) <= max_gap
    buckets = materialize(
        bucket_products.groupBy("user_id", "slot")
        .agg(*rollup_exprs)
        .withColumn("start", when(continues_visit, None).otherwise(col("first")))
        .withColumn("goes_on", lead("first").over(user_window) - col("last") <= max_gap)
        .withColumn("start", F.max("start").over(user_window))
    )
    visit_keys = ["user_id", "start"]
    # A product can appear in several buckets, so recount distinct products for multi-bucket visits.
    multi_bucket_visits = buckets.filter(col("goes_on") | (col("start") < col("first")))
    distinct_product_counts = (
        null_safe_join(
            bucket_products,
            multi_bucket_visits.select(*visit_keys, "slot"),
            ["user_id", "slot"],
        )
        .groupBy(visit_keys)
        .agg(count_distinct("product_id").alias("recount"))
    )
    return (
        buckets.groupBy(visit_keys)
        .agg(*rollup_exprs)
        .join(distinct_product_counts, visit_keys, "left")
        .withColumn("num_products", coalesce("recount", "num_products"))
        .select(
            "user_id",
            from_seconds("first").alias("start_time"),
            from_seconds("last").alias("end_time"),
            *metric_columns,
        )
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the journeys that reach the view, cart and purchase stages, by date of first view.

    A journey is a product viewed in a session, and each stage must occur no earlier than the
    previous one. ``bought_directly`` counts purchases after the view with no cart event in between.
    """
    funnel_events = filter_timestamped_events(events, *JOURNEY_KEYS).filter(
        is_event_type("view", "cart", "purchase")
    )

    def event_time_if(event_type: str) -> Column:
        return when(is_event_type(event_type), col("event_time"))

    journeys = (
        funnel_events.groupBy(*JOURNEY_KEYS)
        .agg(
            F.min(event_time_if("view")).alias("first_view"),
            F.max(event_time_if("purchase")).alias("last_purchase"),
            F.max(event_time_if("cart")).alias("last_cart"),
        )
        .filter(col("first_view").isNotNull())
    )
    # Most journeys can be classified from their first and last timestamps and aggregated now. Those
    # with a purchase keep their join key, to check for a cart event between view and purchase.
    is_bought = col("last_purchase") >= col("first_view")
    purchase_keys = [
        when(is_bought, col(c)).alias(c)
        for c in (*JOURNEY_KEYS, "first_view", "last_purchase")
    ]
    stage_counts = materialize(
        journeys.groupBy(date_of("first_view"), *purchase_keys).agg(
            count("*").alias("viewed"),
            count_if(col("last_cart") >= col("first_view")).alias("carted"),
            count_if(is_bought).alias("bought"),
        )
    )
    carts = (
        funnel_events.filter(is_event_type("cart"))
        .select(*JOURNEY_KEYS, "event_time")
        .distinct()
    )
    cart_conversions = (
        null_safe_join(carts, stage_counts.filter(col("bought") > 0), JOURNEY_KEYS)
        .filter(col("event_time").between(col("first_view"), col("last_purchase")))
        .select("date", *JOURNEY_KEYS)
        .distinct()
        .select("date", lit(1).alias("purchased"))
    )
    return (
        stage_counts.unionByName(cart_conversions, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *sum_columns(["viewed", "carted", "bought"]),
            count("purchased").alias("purchased"),
        )
        .select(
            "date",
            "viewed",
            "carted",
            "purchased",
            (col("bought") - col("purchased")).alias("bought_directly"),
            (col("carted") / col("viewed")).alias("cart_rate"),
            try_divide("purchased", "carted").alias("purchase_rate"),
        )
    )


def abandoned_carts(events: DataFrame, timeout: int = DAY) -> DataFrame:
    """Count converted, removed and abandoned carts per product, and sum the abandoned value.

    A cart is converted if its user buys the product within ``timeout`` seconds, or otherwise
    removed if they remove it in that interval. Time buckets are ``timeout`` wide, so the interval
    covers the rest of the cart's bucket and the start of the next. Only the last outcome in the
    cart's bucket and the first in the next are therefore needed.
    """
    join_keys = ["user_id", "product_id", "slot"]
    bucketed_events = (
        filter_timestamped_events(events, "user_id", "product_id")
        .select("*", to_seconds())
        .select("*", time_slot("second", timeout))
    )
    carts = (
        bucketed_events.filter(is_event_type("cart"))
        .groupBy(*join_keys, "second", "price")
        .count()
    )
    outcome_types = ("purchase", "remove_from_cart")

    def event_seconds_if(event_type: str, bucket_offset: int) -> Column:
        return when(
            is_event_type(event_type) & (col("ahead") == bucket_offset), col("second")
        )

    outcome_times = (
        bucketed_events.filter(is_event_type(*outcome_types))
        .withColumn("ahead", explode(lit([0, 1])))
        .withColumn("slot", col("slot") - col("ahead"))
        .groupBy(*join_keys)
        .agg(
            *(
                F.max(event_seconds_if(event_type, 0)).alias(f"last_{event_type}")
                for event_type in outcome_types
            ),
            *(
                F.min(event_seconds_if(event_type, 1)).alias(f"next_{event_type}")
                for event_type in outcome_types
            ),
        )
    )

    def occurs_within_timeout(event_type: str) -> Column:
        in_same_bucket = col(f"last_{event_type}") >= col("second")
        return in_same_bucket | (col(f"next_{event_type}") <= col("second") + timeout)

    cart_outcome = (
        when(occurs_within_timeout("purchase"), "converted")
        .when(occurs_within_timeout("remove_from_cart"), "removed")
        .otherwise("abandoned")
    )

    def cart_count_if(outcome: str) -> Column:
        return when(col("fate") == outcome, col("count"))

    return (
        null_safe_join(carts, outcome_times, join_keys, "left")
        .withColumn("fate", cart_outcome)
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("carts"),
            *(
                zeroifnull(F.sum(cart_count_if(outcome))).alias(outcome)
                for outcome in CART_OUTCOMES
            ),
            F.sum(cart_count_if("abandoned") * col("price")).alias("abandoned_value"),
        )
    )


def filter_checkout_events(events: DataFrame) -> DataFrame:
    """Return cart and purchase events with a non-null session, product and timestamp."""
    checkout_events = filter_timestamped_events(events, *JOURNEY_KEYS).filter(
        is_event_type("cart", "purchase")
    )
    return checkout_events.select(*JOURNEY_KEYS, "event_time", "event_type")


def match_carts(checkout_events: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Match each purchase from :func:`filter_checkout_events` to its latest preceding cart event.

    The cart event must have the same session and product and be at most ``max_wait`` seconds
    earlier; if there is none, ``cart_time`` and ``seconds_to_purchase`` are null. Time buckets are
    ``max_wait`` wide and each cart event is replicated into the next bucket, so only the
    purchase's own bucket has to be searched.
    """
    bucket_offsets = when(is_event_type("cart"), lit([0, 1])).otherwise(lit([0]))
    bucket_window = Window.partitionBy(*JOURNEY_KEYS, "slot").orderBy("second")
    latest_cart = F.max(when(is_event_type("cart"), col("second"))).over(bucket_window)
    wait_seconds = col("second") - col("latest_cart")
    return (
        checkout_events.distinct()
        .select("*", to_seconds(), explode(bucket_offsets).alias("ahead"))
        .withColumn("slot", time_slot("second", max_wait) + col("ahead"))
        .withColumn("latest_cart", latest_cart)
        .filter(is_event_type("purchase"))
        .select(
            *JOURNEY_KEYS,
            col("event_time").alias("purchase_time"),
            when(wait_seconds <= max_wait, from_seconds("latest_cart")).alias(
                "cart_time"
            ),
            when(wait_seconds <= max_wait, wait_seconds).alias("seconds_to_purchase"),
        )
    )


def _pair_consecutive_values(
    events: DataFrame, keys: Sequence[str], value_column: str, bucket_width: int
) -> DataFrame:
    """Return each key's consecutive value pairs as ``source`` and ``target``, with the key columns.

    Duplicates count once, and events in the same second are ordered by value. Pairs are formed
    within each time bucket, then between a bucket's last value and the first in the key's next one.
    """
    bucket_window = Window.partitionBy(*keys, "slot").orderBy("second", "target")
    lagged_events = (
        filter_timestamped_events(events, *keys, value_column)
        .select(*keys, col(value_column).alias("target"), to_seconds())
        .distinct()
        .select("*", time_slot("second", bucket_width))
        .withColumn("source", lag("target").over(bucket_window))
        .withColumn("ends_slot", lead("target").over(bucket_window).isNull())
    )
    is_bucket_start = col("source").isNull()
    key_window = Window.partitionBy(*keys).orderBy("second", "target")
    within_bucket_pairs = lagged_events.filter(~is_bucket_start).select(
        *keys, "source", "target"
    )
    cross_bucket_pairs = (
        lagged_events.filter(is_bucket_start | col("ends_slot"))
        .withColumn("before", lag("target").over(key_window))
        .filter(is_bucket_start & isnotnull("before"))
        .select(*keys, col("before").alias("source"), "target")
    )
    return within_bucket_pairs.unionByName(cross_bucket_pairs)


def count_view_transitions(
    events: DataFrame, bucket_width: int = 15 * MINUTE
) -> DataFrame:
    """Count consecutive views within a session from ``source`` to a different ``target`` product.

    Views in the same second are ordered by product id.
    """
    return (
        _pair_consecutive_values(
            events.filter(is_event_type("view")),
            ["user_session"],
            "product_id",
            bucket_width,
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def brand_switching(events: DataFrame, bucket_width: int = HOUR) -> DataFrame:
    """Count brand transitions between each user's consecutive purchases within a category.

    ``moves`` counts transitions, including those to the same brand, and ``buyers`` counts their
    distinct users. ``share`` is the fraction of all transitions from the source brand. Purchases
    in the same second are ordered by brand, and duplicates count once.
    """
    source_keys = ["category_code", "from_brand"]
    transitions = materialize(
        _pair_consecutive_values(
            purchases(events), ["user_id", "category_code"], "brand", bucket_width
        )
        .withColumnsRenamed({"source": "from_brand", "target": "to_brand"})
        .groupBy(*source_keys, "to_brand")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("buyers"))
    )
    totals = transitions.groupBy(source_keys).agg(F.sum("moves").alias("total"))
    share = col("moves") / col("total")
    return (
        null_safe_join(transitions, totals, source_keys)
        .withColumn("share", share)
        .drop("total")
    )
