"""Predict which carts convert to a purchase within one hour."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tillscope.functions.metrics import is_event_type, sum_columns
from tillscope.functions.time import HOUR, date_of, from_seconds, to_seconds
from tillscope.models.classifier import score_with_classifier, train_classifier
from tillscope.operators.joins import null_safe_join
from tillscope.operators.journeys import JOURNEY_KEYS
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.workspace import materialize

FEATURES = ("log_price", "lacks_price", "was_viewed", "log_dwell", "user_log_odds")


def _outcome_date() -> Column:
    """Return the date on which a cart's conversion window closes and its outcome is known."""
    return date_of(from_seconds(col("cart_second") + HOUR))


def _build_cart_examples(events: DataFrame) -> DataFrame:
    """Return the first cart event per session and product, with its dwell time and label."""
    funnel_events = (
        filter_timestamped_events(events, *JOURNEY_KEYS)
        .filter(is_event_type("view", "cart", "purchase"))
        .select("*", to_seconds())
    )

    def first_event_time(event_type: str) -> Column:
        return F.min(when(is_event_type(event_type), col("second"))).alias(
            f"{event_type}_second"
        )

    journeys = funnel_events.groupBy(*JOURNEY_KEYS).agg(
        first_event_time("view"), first_event_time("cart")
    )
    checkout_events = (
        funnel_events.filter(is_event_type("cart", "purchase"))
        .groupBy(*JOURNEY_KEYS, "event_type", "second")
        .agg(F.min("price").alias("price"), F.min("user_id").alias("user_id"))
    )
    seconds_since_cart = col("second") - col("cart_second")
    dwell_time = col("cart_second") - col("view_second")
    is_first_cart = is_event_type("cart") & (seconds_since_cart == 0)
    return (
        null_safe_join(
            checkout_events, journeys.dropna(subset="cart_second"), JOURNEY_KEYS
        )
        .groupBy(
            *JOURNEY_KEYS,
            "cart_second",
            when(dwell_time >= 0, dwell_time).alias("dwell"),
        )
        .agg(
            *(
                F.min(when(is_first_cart, col(c))).alias(c)
                for c in ("price", "user_id")
            ),
            bool_or(
                is_event_type("purchase") & seconds_since_cart.between(0, HOUR)
            ).alias("purchased"),
        )
    )


def _compute_user_log_odds(examples: DataFrame) -> DataFrame:
    """Compute smoothed conversion log odds per user and date, from earlier dates' outcomes only."""
    user_carts = examples.filter(col("user_id").isNotNull())
    converted = col("purchased").cast("int")
    outcomes = user_carts.select(
        "user_id",
        _outcome_date(),
        converted.alias("won"),
        (1 - converted).alias("lost"),
    )
    lookup_dates = user_carts.select(
        "user_id", date_of(from_seconds("cart_second")), lit(0), lit(0)
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_log_count(count_col: str) -> Column:
        return log(zeroifnull(F.sum(count_col).over(history_window)) + 2)

    return (
        outcomes.union(lookup_dates)
        .groupBy("user_id", "date")
        .agg(*sum_columns(["won", "lost"]))
        .select(
            "user_id",
            "date",
            (smoothed_log_count("won") - smoothed_log_count("lost")).alias(
                "user_log_odds"
            ),
        )
    )


def build_cart_features(events: DataFrame) -> DataFrame:
    """Return one row per session and carted product, with features as of ``cart_time``."""
    examples = materialize(_build_cart_examples(events)).withColumn(
        "cart_time", from_seconds("cart_second")
    )
    dated_examples = examples.select("*", date_of("cart_time"))
    return null_safe_join(
        dated_examples, _compute_user_log_odds(examples), ["user_id", "date"], "left"
    ).select(
        *JOURNEY_KEYS,
        "cart_time",
        "purchased",
        _outcome_date().alias("decided_on"),
        log1p(greatest("price", lit(0))).alias("log_price"),
        (zeroifnull("price") <= 0).alias("lacks_price"),
        isnotnull("dwell").alias("was_viewed"),
        log1p(zeroifnull("dwell")).alias("log_dwell"),
        zeroifnull("user_log_odds").alias("user_log_odds"),
    )


def predict_cart_conversion(
    events: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on cart outcomes known before ``cutoff``, save the model, and score later carts."""
    examples = materialize(build_cart_features(events))
    train_classifier(
        examples.filter(col("decided_on") < cutoff), FEATURES, "purchased", model_path
    )
    scored = score_with_classifier(
        examples.filter(date_of("cart_time") >= cutoff), model_path
    )
    return scored.select(*JOURNEY_KEYS, "cart_time", "purchased", "score")
