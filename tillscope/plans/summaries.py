"""Pre-aggregated summary tables from which all standard reports are derived."""

from collections.abc import Callable
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillscope.functions.metrics import is_event_type, metric_counts
from tillscope.functions.money import amount_paid
from tillscope.functions.time import date_of, month_of, month_start
from tillscope.operators import activity, popularity, revenue
from tillscope.operators.prepare import purchases
from tillscope.schema import DIMENSIONS, METRICS
from tillscope.workspace import Workspace


def _materialized_property(compute: Callable[["Summaries"], DataFrame]) -> property:
    """Create a thread-safe cached property that materializes its DataFrame on first access."""

    @wraps(compute)
    def get_or_materialize(summaries: "Summaries") -> DataFrame:
        with summaries.locks.setdefault(compute, Lock()):
            if compute not in summaries.tables:
                summaries.tables[compute] = summaries.workspace.save(compute(summaries))
        return summaries.tables[compute]

    return property(get_or_materialize)


class Summaries:
    """Summary tables over a columnar event log. Each scans only the rows and columns it needs."""

    def __init__(self, events: DataFrame, workspace: Workspace):
        self.events, self.workspace = events, workspace
        self.locks, self.tables = {}, {}

    @_materialized_property
    def user_days(self) -> DataFrame:
        """The five activity metrics per user and date."""
        return activity.user_events_by_day(self.events)

    @_materialized_property
    def days(self) -> DataFrame:
        """The five activity metrics per date."""
        return activity.roll_up(self.user_days, "date")

    @_materialized_property
    def spending(self) -> DataFrame:
        """Spending per buyer and date."""
        return revenue.user_spending_by_day(self.events)

    @_materialized_property
    def sales(self) -> DataFrame:
        """Purchase counts per product, brand, category and month."""
        grouped = purchases(self.events).groupBy(*DIMENSIONS, month_of())
        return grouped.agg(count("product_id").alias("purchase_count"))

    @property
    def nulls(self) -> DataFrame:
        """Null counts for each dimension column."""
        return popularity.null_counts(self.events)


class OnePassSummaries(Summaries):
    """Summary tables computed in a single pass, for text sources that are expensive to parse.

    One aggregation covers two grains: all events are aggregated by user and date, and purchases
    are also aggregated by product and month.
    """

    @_materialized_property
    def both_grains(self) -> DataFrame:
        grain_flags = when(is_event_type("purchase"), lit([False, True])).otherwise(
            lit([False])
        )
        by_product = col("by_product")
        return (
            self.events.select("*", date_of())
            .withColumn("by_product", explode(grain_flags))
            .groupBy(
                by_product,
                when(by_product, month_start("date"))
                .otherwise(col("date"))
                .alias("date"),
                when(~by_product, col("user_id")).alias("user_id"),
                *(when(by_product, col(name)).alias(name) for name in DIMENSIONS),
            )
            .agg(
                *metric_counts(),
                F.sum(amount_paid()).alias("spending"),
                *(count_if(isnull(name)).alias(f"no_{name}") for name in DIMENSIONS),
            )
        )

    @property
    def user_days(self) -> DataFrame:
        return self.both_grains.filter("NOT by_product").select(
            *METRICS, "user_id", "date"
        )

    @_materialized_property
    def spending(self) -> DataFrame:
        buyer_days = self.both_grains.filter("NOT by_product AND num_purchases > 0")
        return buyer_days.select("spending", "user_id", "date")

    @_materialized_property
    def sales(self) -> DataFrame:
        purchase_count = (col("num_purchases") - col("no_product_id")).alias(
            "purchase_count"
        )
        return self.both_grains.filter("by_product").select(
            *DIMENSIONS, month_of("date"), purchase_count
        )

    @property
    def nulls(self) -> DataFrame:
        agg_exprs = (zeroifnull(F.sum(f"no_{name}")).alias(name) for name in DIMENSIONS)
        null_counts = self.both_grains.filter("NOT by_product").agg(*agg_exprs)
        return null_counts.unpivot([], list(DIMENSIONS), "column_name", "null_count")
