"""Histograms of daily activity and turnover."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import histograms
from tillscope.queries.activity import EVENTS_BY_DAY_SQL
from tillscope.queries.common import METRIC_NAMES_SQL, PURCHASES_SQL
from tillscope.sources.tables import load_events


def daily_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each daily activity metric, with integer-width bins starting at zero."""
    return histograms.daily_count_histogram(load_events(spark, data_dir))


DAILY_COUNT_HISTOGRAM_SQL = f"""
WITH days AS (FROM ({EVENTS_BY_DAY_SQL}) UNPIVOT (value FOR metric IN ({METRIC_NAMES_SQL}))),
scales AS (
    SELECT metric, greatest(max(value), 1) AS top, greatest(max(value) // 20, 1) AS width
    FROM days GROUP BY metric
),
bins AS (
    SELECT metric, top, lo // width AS bin, lo, least(lo + width, top) AS hi
    FROM (SELECT *, unnest(range(0, top, width)) AS lo FROM scales)
)
SELECT metric, bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
       count(*) FILTER (value >= lo AND (value < hi OR hi = top)) AS num_days
FROM bins JOIN days USING (metric) GROUP BY metric, bin, lo, hi
"""


def turnover_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of daily turnover, with 20 equal-width bins from its minimum to maximum."""
    return histograms.turnover_histogram(load_events(spark, data_dir))


TURNOVER_HISTOGRAM_SQL = f"""
WITH days AS (
    SELECT 'turnover' AS metric, sum(paid)::DECIMAL(30, 2) AS value
    FROM {PURCHASES_SQL} WHERE paid IS NOT NULL GROUP BY date
),
scales AS (
    SELECT metric, min(value) AS low, max(value) AS top, (max(value) - min(value)) * 0.05 AS width
    FROM days GROUP BY metric
),
bins AS (
    SELECT metric, top, bin, low + bin * width AS lo, low + (bin + 1) * width AS hi
    FROM (SELECT *, unnest(range(CASE WHEN width > 0 THEN 20 ELSE 1 END)) AS bin FROM scales)
)
SELECT metric, bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
       count(*) FILTER (value >= lo AND (value < hi OR hi = top)) AS num_days
FROM bins JOIN days USING (metric) GROUP BY metric, bin, lo, hi
"""

DAILY_HISTOGRAMS_SQL = (
    f"({DAILY_COUNT_HISTOGRAM_SQL}) UNION ALL ({TURNOVER_HISTOGRAM_SQL})"
)


def histogram_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six histograms with bin midpoints for plotting."""
    return histograms.with_bin_midpoints(
        histograms.build_daily_histograms(load_events(spark, data_dir))
    )


HISTOGRAM_MIDPOINTS_SQL = (
    f"SELECT *, (lo + hi) / 2 AS mid FROM ({DAILY_HISTOGRAMS_SQL})"
)
