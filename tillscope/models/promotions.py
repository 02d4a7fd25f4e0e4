"""Detect promotions in the event log and estimate their incremental turnover.

Detection uses the distinct buyer count, which neither a crawler nor a single reseller can
inflate. Each day is first compared with its weekday's median over a full year, which is robust
even to long promotions. Its baseline is then the median of the nearest non-surge days on the same
weekday. All windows here are over dates or over the categories of one promotion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    session_window,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tillscope.functions.columns import array_median
from tillscope.functions.time import date_of
from tillscope.operators.prepare import purchases, filter_timestamped_events
from tillscope.workspace import materialize

BASELINE_WINDOW_DAYS = 28
PRE_PROMOTION_DAYS = 7
HALF_YEAR_DAYS = 182
COMPARABLE_DAYS = 8

_PROMOTION_KEYS = ("promotion_start", "promotion_end")
_SUM_COLUMNS = ("turnover", "expected_turnover", "run_up", "expected_run_up")
_MIN_COMPARABLE_DAYS = 3
_MIN_STANDARD_DEVIATIONS = 4
_MIN_PRE_PROMOTION_DEVIATIONS = 2
# Baseline days above this multiple of the median turnover are excluded from the category mix.
_OUTLIER_DAY_FACTOR = 2


def _select_sales(events: DataFrame) -> DataFrame:
    return purchases(filter_timestamped_events(events)).select(
        date_of(), "user_id", "category_code", "price"
    )


def _flag_surge_days(sales: DataFrame, min_lift: float) -> DataFrame:
    """Return turnover, buyer count, baseline buyer count and a surge flag per date with sales."""
    buyers = col("buyers")
    weekday_window = Window.partitionBy(weekday("date"))
    year_window = weekday_window.orderBy(unix_date("date")).rangeBetween(
        -HALF_YEAR_DAYS, HALF_YEAR_DAYS
    )

    def is_surge(baseline: Column) -> Column:
        is_significant = buyers - baseline >= _MIN_STANDARD_DEVIATIONS * sqrt(
            baseline + 1
        )
        return (buyers >= min_lift * baseline) & is_significant

    def distance_sort_key(day: Column) -> Column:
        return struct(
            F.abs(datediff(day.date, "date")), day.date, day.buyers.alias("buyers")
        )

    non_surge_day = when(~is_surge(array_median(col("year"))), struct("date", "buyers"))
    other_days = F.filter("calm_days", lambda day: day.date != col("date"))
    nearest_days = F.slice(
        sort_array(transform(other_days, distance_sort_key)), 1, COMPARABLE_DAYS
    )
    return (
        sales.groupBy("date")
        .agg(
            count_distinct("user_id").alias("buyers"),
            zeroifnull(F.sum("price")).cast("double").alias("takings"),
        )
        .withColumn("year", collect_list(buyers).over(year_window))
        .withColumn("calm_days", collect_list(non_surge_day).over(weekday_window))
        .withColumn("comparable", nearest_days.buyers)
        .filter(size("comparable") >= _MIN_COMPARABLE_DAYS)
        .select(
            "date", "takings", buyers, array_median(col("comparable")).alias("normal")
        )
        .withColumn("surged", is_surge(col("normal")))
    )


def _group_surge_days(daily_stats: DataFrame) -> DataFrame:
    consecutive_days = session_window(col("date").cast("timestamp_ntz"), "36 hours")
    return (
        daily_stats.filter("surged")
        .groupBy(consecutive_days)
        .agg(
            F.min("date").alias("promotion_start"),
            F.max("date").alias("promotion_end"),
            try_divide(F.sum("buyers"), F.sum("normal")).alias("buyer_lift"),
        )
        .select(*_PROMOTION_KEYS, "buyer_lift")
    )


def detect_promotions(events: DataFrame, min_lift: float = 1.75) -> DataFrame:
    """Find runs of consecutive days with at least ``min_lift`` times the baseline buyer count."""
    return _group_surge_days(_flag_surge_days(_select_sales(events), min_lift))


def _label_promotion_phases(daily_stats: DataFrame, min_lift: float) -> DataFrame:
    """Label dates in and around each promotion as ``sale``, ``run_up`` or ``ordinary`` (baseline).

    Dates that belong to another promotion are excluded. So are outages, which would be mistaken
    for deferred purchases. An outage is a drop in buyers by a factor of at least ``2 * min_lift``.
    """
    start, end = map(col, _PROMOTION_KEYS)
    date_range = sequence(
        start - PRE_PROMOTION_DAYS - BASELINE_WINDOW_DAYS, end + BASELINE_WINDOW_DAYS
    )
    phase_priority = (
        when(col("date").between(start, end), 2)
        .when(col("date").between(start - PRE_PROMOTION_DAYS, start), 1)
        .otherwise(0)
    )
    return (
        _group_surge_days(daily_stats)
        .select(*_PROMOTION_KEYS, explode(date_range).alias("date"))
        .withColumn("closest", F.max(phase_priority).over(Window.partitionBy("date")))
        .filter(phase_priority == col("closest"))
        .join(daily_stats.filter(col("buyers") * 2 * min_lift > col("normal")), "date")
        .withColumn("phase", get(lit(["ordinary", "run_up", "sale"]), "closest"))
        .select(*_PROMOTION_KEYS, "date", "phase", "takings", "buyers", "normal")
    )


def _phase_indicator(phase: str) -> Column:
    return (col("phase") == phase).cast("double")


def _compute_day_weights(phases: DataFrame) -> DataFrame:
    """Compute the weight of each date's turnover in each of a promotion's ``_SUM_COLUMNS``.

    Expected turnover for a sale or run-up day is the median of the baseline days on the same
    weekday, which is robust to any single buyer, split by those days' mean category mix. If there
    are no such days, it falls back to the day's actual turnover.
    """
    weekday_window = Window.partitionBy(*_PROMOTION_KEYS, weekday("date"))
    turnover = col("takings")
    baseline_turnover = col("usual")
    is_baseline = col("phase") == "ordinary"
    is_comparable = (
        is_baseline
        & (turnover > 0)
        & (turnover <= _OUTLIER_DAY_FACTOR * baseline_turnover)
    )

    def baseline_weight(phase: str) -> Column:
        num_phase_days = F.sum(_phase_indicator(phase)).over(weekday_window)
        num_comparable_days = count_if(is_comparable).over(weekday_window)
        scale = when(is_comparable, baseline_turnover / turnover).otherwise(0)
        return coalesce(
            scale * try_divide(num_phase_days, num_comparable_days),
            _phase_indicator(phase),
        )

    weights = (
        _phase_indicator("sale"),
        baseline_weight("sale"),
        _phase_indicator("run_up"),
        baseline_weight("run_up"),
    )
    median = F.median(when(is_baseline, turnover)).over(weekday_window)
    return phases.withColumn("usual", median).withColumns(
        dict(zip(_SUM_COLUMNS, weights))
    )


def _estimate_deferred_buyer_shares(phases: DataFrame) -> DataFrame:
    """Estimate ``waiting``, the share of baseline buyers missing from each promotion's run-up.

    The share is zero unless the shortfall is significant given the variance of the baseline days.
    """
    shortfall = col("normal") - col("buyers")
    run_up_shortfall = F.sum(shortfall * _phase_indicator("run_up"))
    variance = try_divide(
        F.sum(shortfall**2 * _phase_indicator("ordinary")),
        F.sum(_phase_indicator("ordinary")),
    )
    noise_threshold = _MIN_PRE_PROMOTION_DEVIATIONS * sqrt(
        variance * F.sum(_phase_indicator("run_up"))
    )
    share = try_divide(
        run_up_shortfall, F.sum(col("normal") * _phase_indicator("run_up"))
    )
    deferred_share = when(run_up_shortfall > noise_threshold, share).otherwise(0)
    return phases.groupBy(*_PROMOTION_KEYS).agg(deferred_share.alias("waiting"))


def estimate_promotion_effect(events: DataFrame, min_lift: float = 1.75) -> DataFrame:
    """Estimate incremental turnover per promotion and category.

    ``expected_turnover`` is the category's turnover on the same weekdays in the baseline weeks
    around the promotion. ``postponed_turnover`` is the part of the uplift deferred from the week
    before, and ``extra_turnover`` is the remainder, which can be negative. One week of a single
    category is mostly noise, so deferral is estimated shop-wide and then allocated in proportion
    to each category's shortfall. Purchases with a null category form their own group.
    """
    sales = materialize(_select_sales(events))
    phases = materialize(
        _label_promotion_phases(
            materialize(_flag_surge_days(sales, min_lift)), min_lift
        )
    )
    uplift = col("turnover") - col("expected_turnover")
    shortfall = greatest(
        least(col("expected_run_up") - col("run_up"), uplift), lit(0.0)
    )
    promotion_window = Window.partitionBy(*_PROMOTION_KEYS)
    total_deferred = col("waiting") * F.sum("expected_run_up").over(promotion_window)
    deferred = shortfall * least(
        try_divide(total_deferred, F.sum(shortfall).over(promotion_window)), lit(1.0)
    )
    return (
        sales.groupBy("date", "category_code")
        .agg(zeroifnull(F.sum("price")).alias("amount"))
        .join(_compute_day_weights(phases), "date")
        .groupBy(*_PROMOTION_KEYS, "category_code")
        .agg(
            *(
                F.round(F.sum(col("amount") * col(name)), 2).alias(name)
                for name in _SUM_COLUMNS
            )
        )
        .join(_estimate_deferred_buyer_shares(phases), list(_PROMOTION_KEYS))
        .select(
            *_PROMOTION_KEYS,
            "category_code",
            "turnover",
            "expected_turnover",
            F.round(deferred, 2).alias("postponed_turnover"),
            F.round(uplift - deferred, 2).alias("extra_turnover"),
        )
    )
