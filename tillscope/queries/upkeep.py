"""Table maintenance queries: incremental loads, late event merges and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillscope.functions.money import amount_paid, to_price
from tillscope.functions.time import month_of
from tillscope.operators.joins import null_safe_join
from tillscope.plans.incremental import DailyReport, UserTotals
from tillscope.plans.late_events import EventArchive
from tillscope.queries.common import (
    EVENTS_SQL,
    EXACT_PRICE_SQL,
    METRIC_COUNTS_SQL,
    PARSED_TIME_SQL,
    cast_amounts_to_double,
)
from tillscope.schema import EVENT_KEY_COLUMNS
from tillscope.sources.tables import (
    read_in_small_splits,
    load_events,
    read_late_events,
    read_shop_events,
)
from tillscope.workspace import scratch_path


def merge_monthly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each monthly export into the daily activity and turnover report."""
    report = DailyReport(spark, scratch_path(spark, "daily_report"))
    report.catch_up(load_events(spark, data_dir))
    return cast_amounts_to_double(report.read())


MERGE_MONTHLY_BATCHES_SQL = f"""
SELECT date, {METRIC_COUNTS_SQL}, sum(paid)::DOUBLE AS turnover FROM {EVENTS_SQL} GROUP BY date
"""


def upsert_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's lifetime activity and spending, one monthly export at a time."""
    totals = UserTotals(spark, scratch_path(spark, "user_totals"))
    totals.catch_up(load_events(spark, data_dir))
    return cast_amounts_to_double(totals.read())


UPSERT_USER_TOTALS_SQL = f"""
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT date) AS active_days,
       count(event_type) AS num_events, count(*) FILTER (event_type = 'purchase') AS num_purchases,
       sum(paid)::DOUBLE AS spending
FROM {EVENTS_SQL} GROUP BY user_id
"""


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log, merge late events not already in it, and return monthly merge statistics."""
    archive = EventArchive(spark, scratch_path(spark, "event_archive"))
    archive.add_export(
        "shop_events", read_in_small_splits(read_shop_events, spark, data_dir)
    )
    return cast_amounts_to_double(archive.merge_late(read_late_events(spark, data_dir)))


MERGE_LATE_EVENTS_SQL = f"""
WITH archived AS (SELECT {", ".join(EVENT_KEY_COLUMNS)} FROM shop_events),
offered AS (SELECT {", ".join(EVENT_KEY_COLUMNS)} FROM late_events),
labelled AS (
    SELECT *, 'before' AS part FROM archived
    UNION ALL SELECT *, 'offered' FROM offered
    UNION ALL SELECT *, 'added' FROM (FROM offered EXCEPT FROM archived)
)
SELECT strftime({PARSED_TIME_SQL}, '%Y-%m') AS month,
       count(*) FILTER (part = 'before') AS rows_before,
       count(*) FILTER (part = 'offered') AS rows_offered,
       count(*) FILTER (part = 'added') AS rows_added,
       count(*) FILTER (part <> 'offered') AS rows_after,
       (sum({EXACT_PRICE_SQL}) FILTER (part = 'added' AND event_type = 'purchase'))::DOUBLE
           AS turnover_added
FROM labelled GROUP BY 1
"""


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exports and monthly late event batches, compact files, and return monthly stats."""
    archive = EventArchive(spark, scratch_path(spark, "event_archive"))
    feeds = {
        "export": read_shop_events(spark, data_dir).withColumnRenamed(
            "log_file", "delivery"
        ),
        "late": read_late_events(spark, data_dir).withColumn(
            "delivery", month_of("received_at")
        ),
    }
    for feed_name, df in feeds.items():
        for (batch_id,) in sorted(df.select("delivery").distinct().collect()):
            archive.add_export(
                f"{feed_name} {batch_id}", df.filter(df.delivery == batch_id)
            )
    file_counts_df = archive.compact()
    monthly_stats_df = (
        archive.read()
        .groupBy("month")
        .agg(
            count("*").alias("num_rows"),
            count_distinct("user_id").alias("num_users"),
            F.sum(amount_paid(to_price("price"))).alias("turnover"),
        )
    )
    return cast_amounts_to_double(
        null_safe_join(monthly_stats_df, file_counts_df, ["month"])
    )


# SQL equivalent of compact_event_table, excluding the file counts.
ARCHIVED_MONTHS_SQL = f"""
SELECT strftime({PARSED_TIME_SQL}, '%Y-%m') AS month, count(*) AS num_rows,
       count(DISTINCT user_id) AS num_users,
       (sum({EXACT_PRICE_SQL}) FILTER (event_type = 'purchase'))::DOUBLE AS turnover
FROM (FROM shop_events UNION ALL BY NAME FROM late_events) GROUP BY 1
"""
