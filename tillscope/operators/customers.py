"""Customer lifetime analytics, using only purchases with a timestamp and a user ID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    months_between,
    unix_date,
    when,
)

from tillscope.functions.columns import integer_divide
from tillscope.functions.time import date_of, month_of, month_start
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.operators.ranking import with_preceding_total
from tillscope.schema import AMOUNT_TYPE
from tillscope.workspace import materialize


def _sum_spending_by_period(events: DataFrame, period: Column) -> DataFrame:
    valid_purchases = purchases(filter_timestamped_events(events, "user_id"))
    return valid_purchases.groupBy("user_id", period).agg(
        F.sum("price").alias("spending")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention and spending for cohorts defined by first purchase month."""
    return (
        _sum_spending_by_period(events, month_start())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("long").alias("months_since"),
        )
        .agg(count("*").alias("buyers"), F.sum("spending").alias("spending"))
        .withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort")))
        .select(
            month_of("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "buyers",
            (col("buyers") / col("cohort_size")).alias("retention"),
            "spending",
        )
    )


def _build_quantile_scores(
    df: DataFrame, metrics: dict[str, Column], num_rows: int, levels: int
) -> list[Column]:
    """Build a score expression per metric: ``1 + levels * (rows with a lower value) // num_rows``.

    Distinct values are ranked across the cluster. Only each score's lower bound is collected to
    the driver, so ``df`` itself is scored without a sort or a join.
    """
    value_counts = (
        df.select(
            *(metric.cast(AMOUNT_TYPE).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        with_preceding_total(value_counts, "name", ["merit"], col("count"))
        .groupBy(
            "name",
            (1 + integer_divide(levels * col("preceding"), max(num_rows, 1))).alias(
                "grade"
            ),
        )
        .agg(F.min("merit").alias("floor"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return [score.cast("long").alias(name) for name, score in scores.items()]


def buyer_rfm_scores(events: DataFrame, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and monetary value (RFM).

    Scores are based on the share of buyers who rank strictly lower, so ties get the same score.
    Recency is measured relative to the latest purchase date across all buyers.
    """
    buyers = materialize(
        _sum_spending_by_period(events, date_of())
        .groupBy("user_id")
        .agg(
            unix_date(F.max("date")).alias("last_day"),
            count("*").alias("purchase_days"),
            coalesce(F.sum("spending"), lit(0)).alias("spending"),
        )
    )
    num_buyers, reference_day = buyers.agg(count("*"), F.max("last_day")).first()
    rfm_metrics = {
        "r_score": col("last_day"),
        "f_score": col("purchase_days"),
        "m_score": col("spending"),
    }
    return buyers.select(
        "user_id",
        (lit(reference_day) - col("last_day")).cast("long").alias("recency_days"),
        "purchase_days",
        "spending",
        *_build_quantile_scores(buyers, rfm_metrics, num_buyers, levels),
    )
