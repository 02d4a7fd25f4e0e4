"""Turnover and user spending.

Each event represents one unit, so amounts are sums of purchase prices. A period or user without
purchases has no row, and a sum is null if all of its prices are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit, when, zeroifnull

from tillscope.functions.time import date_of, month_of, month_start
from tillscope.operators.activity import TOP_USERS
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.operators.ranking import top_overall, top_with_ties


def _sum_by_keys(
    df: DataFrame, amount_column: str, output_column: str, *keys: Column | str
) -> DataFrame:
    sums = df.groupBy(*keys).agg(F.sum(amount_column).alias(output_column))
    return sums.select(output_column, *sums.columns[:-1])


def _sum_purchases(
    events: DataFrame, output_column: str, *keys: Column | str
) -> DataFrame:
    return _sum_by_keys(purchases(events), "price", output_column, *keys)


def turnover_by_day(events: DataFrame) -> DataFrame:
    """Return turnover per date."""
    return _sum_purchases(events, "turnover", date_of())


def turnover_by_month(events: DataFrame) -> DataFrame:
    """Return turnover per month."""
    return _sum_purchases(events, "turnover", month_of())


def turnover_total(events: DataFrame) -> DataFrame:
    """Return turnover for the whole log, always as exactly one row."""
    return _sum_purchases(events, "turnover")


def user_spending_by_day(events: DataFrame) -> DataFrame:
    """Return spending per user and date."""
    return _sum_purchases(events, "spending", "user_id", date_of())


def user_spending_by_month(events: DataFrame) -> DataFrame:
    """Return spending per user and month."""
    return _sum_purchases(events, "spending", "user_id", month_of())


def roll_up_spending(
    spending: DataFrame, output_column: str, *keys: Column | str
) -> DataFrame:
    """Sum ``spending`` to a coarser grain as ``output_column``."""
    return _sum_by_keys(spending, "spending", output_column, *keys)


def get_period_top_spenders(spending: DataFrame, period: str) -> DataFrame:
    """Return all users tied for each period's highest spending, given totals by user and period."""
    return top_with_ties(spending, period, "spending", 1).select(
        "user_id", "spending", period
    )


def top_spenders_by_day(events: DataFrame) -> DataFrame:
    """Return all users tied for the highest spending on each date."""
    return get_period_top_spenders(user_spending_by_day(events), "date")


def top_spenders_by_month(events: DataFrame) -> DataFrame:
    """Return all users tied for the highest spending in each month."""
    return get_period_top_spenders(user_spending_by_month(events), "month")


def top_spenders(events: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` users by total spending, breaking ties by ascending user id."""
    return top_overall(
        _sum_purchases(events, "spending", "user_id"), "spending", "user_id", k
    )


def turnover_bridge(events: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in turnover into four additive effects.

    For products bought in both months, ``volume_effect`` is the change in units at the previous
    mean price and ``price_effect`` is the remainder. ``entry_effect`` covers products not bought
    in the previous month, and ``exit_effect`` those no longer bought. Purchases need a timestamp
    and a price, null product ids count as one product, and both months must have purchases.
    """

    def sum_for_month(column: str, months_back: int) -> Column:
        return F.sum(when(col("months_back") == months_back, col(column)))

    product_sales = (
        purchases(filter_timestamped_events(events, "price"))
        .groupBy("product_id", month_start())
        .agg(count("*").alias("units"), F.sum("price").alias("amount"))
        .withColumn("months_back", explode(lit([0, 1])))
        .groupBy("product_id", month_of(add_months("month", "months_back")))
        .agg(
            *(
                sum_for_month(column, lag)
                for lag in (0, 1)
                for column in ("units", "amount")
            )
        )
        .toDF("product_id", "month", "units", "amount", "old_units", "old_amount")
    )
    units, amount, old_units, old_amount = map(col, product_sales.columns[2:])
    # The numerators use exact arithmetic, so an unchanged price gives a price effect of exactly 0.
    effects = {
        "volume_effect": ((units - old_units) * old_amount).cast("double") / old_units,
        "price_effect": (amount * old_units - units * old_amount).cast("double")
        / old_units,
        "entry_effect": when(old_units.isNull(), amount),
        "exit_effect": when(units.isNull(), -old_amount),
    }
    return (
        product_sales.groupBy("month")
        .agg(
            F.sum(old_amount).alias("previous_turnover"),
            F.sum(amount).alias("turnover"),
            *(
                zeroifnull(F.sum(effect)).alias(name)
                for name, effect in effects.items()
            ),
        )
        .dropna()
    )
