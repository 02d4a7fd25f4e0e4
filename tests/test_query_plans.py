"""Tests for the physical plan properties required to run at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.logs import generate_edge_case_log, event, write_rows
from tillscope.models import recommendations
from tillscope.operators import quality
from tillscope.operators.findings import pivot_rankings
from tillscope.operators.joins import null_safe_join
from tillscope.queries import streams
from tillscope.queries.index import get_all_queries
from tillscope.sources.committed_table import Batch
from tillscope.streaming.cart_matches import CartMatches
from tillscope.streaming.job import DatePartitionedTable
from tillscope.workspace import Workspace, materialize_in_small_tasks

QUERIES = get_all_queries()
JOB_MODULES = ("reports", "streams", "upkeep")
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.endswith(JOB_MODULES)
]
LINEAR_ALGEBRA_QUERIES = {"price_response"}
# Maximum event log scans per analysis. All other analyses scan it once.
SCAN_COUNTS = {
    "abandoned_carts": 2,
    "bot_scores": 2,
    "cart_conversion_model": 2,
    "category_prediction": 2,
    "conversion_funnel": 2,
    "leader_bot_check": 2,
    "product_recommendations": 2,
    "top_customers": 2,
}


def get_executed_plan(df):
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    final_plan_lines, initial_plan_depth = [], None
    for line in plan.toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        final_plan_lines.append(line)
    return "\n".join(final_plan_lines)


@pytest.fixture
def plans_of(spark, configure, awkward_tables):
    """Return a function that captures the executed plans of a query and its intermediate tables.

    Automatic broadcast joins and empty relation propagation are disabled to simulate large inputs.
    """
    empty_relation_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.optimizer.excludedRules": empty_relation_rule,
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    original_save = Workspace.save

    def capture_plans(name, tables_dir=awkward_tables):
        plans = []

        def record_plan_and_save(workspace, df):
            plans.append(get_executed_plan(df))
            return original_save(workspace, df)

        with mock.patch.object(Workspace, "save", record_plan_and_save):
            plans.append(get_executed_plan(QUERIES[name](spark, tables_dir)))
        return "\n".join(plans)

    return capture_plans


def find_log_scans(plans):
    return re.findall(r"FileScan parquet .*shop_events\.parquet.*", plans)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_avoids_python_udfs_cross_joins_and_extra_scans(plans_of, name):
    plans = plans_of(name)
    assert not re.findall(r"\w*(?:Python|Pandas|Cartesian|NestedLoop)\w*", plans)
    assert ("Arrow" in plans) == (name in LINEAR_ALGEBRA_QUERIES)
    assert 1 <= len(find_log_scans(plans)) <= SCAN_COUNTS.get(name, 1)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("events_total", "event_type"),
        ("most_active_users", "event_type user_id"),
        ("top_spenders_by_day", "event_time event_type price user_id"),
        ("popular_brands", "event_type product_id brand"),
    ],
)
def test_scan_prunes_unused_columns(plans_of, name, columns):
    (scan,) = find_log_scans(plans_of(name))
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns.split()


@pytest.mark.parametrize(
    "name",
    [
        "turnover_by_day",
        "popular_products_by_month",
        "cohort_retention",
        "bought_together",
    ],
)
def test_purchase_filter_is_pushed_down(plans_of, name):
    (scan,) = find_log_scans(plans_of(name))
    assert "EqualTo(event_type,purchase)" in scan


@pytest.mark.parametrize(
    "name", ["most_active_users", "top_spenders_by_month", "popular_products_by_month"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plans_of, name):
    assert re.search(r"WindowGroupLimit .*row_number\(\), \d+, Partial", plans_of(name))


def test_null_safe_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 300_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined = null_safe_join(
        df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    )
    aggregated = joined.groupBy("key").agg(F.sum(col("top") - col("id")))
    assert "skew=true" in get_executed_plan(aggregated)


def test_pivot_numbers_tied_products_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked = spark.range(4000).selectExpr(
        "id AS product_id", "1 AS rank", "'2020-01' AS month"
    )
    pivot = pivot_rankings(ranked)
    assert collect_sorted_rows(pivot) == [(n + 1, n) for n in range(4000)]
    assert re.search(
        r"windowspecdefinition\(month#\d+, _range#\d+, rank", get_executed_plan(pivot)
    )
    assert len(pivot.inputFiles()) == 8


@pytest.fixture
def ten_splits(configure, tmp_path):
    """Write the edge-case log as 40 files. Spark's 4 MB file open cost yields ten small splits."""
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "2"}
    )
    rows = generate_edge_case_log(seed=1)
    events_dir = tmp_path / "shop_events.parquet"
    events_dir.mkdir()
    for part in range(40):
        write_rows(events_dir / f"{part}.parquet", rows[part::40])
    return str(tmp_path)


def get_shuffle_partition_counts(plans):
    return {int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", plans)}


@pytest.mark.parametrize(
    "name", ["bot_scores", "duplicate_audit", "product_recommendations"]
)
def test_shuffle_partitions_scale_with_input_size(
    spark, plans_of, awkward_tables, ten_splits, name
):
    assert get_shuffle_partition_counts(plans_of(name, ten_splits)) == {10}
    query = QUERIES[name]
    assert collect_sorted_rows(query(spark, ten_splits)) == collect_sorted_rows(
        query(spark, awkward_tables)
    )


def test_streaming_parallelism_scales_with_input_size(
    spark, monkeypatch, awkward_tables, ten_splits
):
    monkeypatch.setattr(streams, "scratch_path", lambda *_: f"{ten_splits}/job")
    matches = streams.stream_cart_to_purchase(spark, ten_splits)
    assert len(spark.read.parquet(f"{ten_splits}/job/inbox/*").inputFiles()) >= 10
    assert matches.sparkSession is spark
    assert_matches_sql(matches, streams.STREAM_CART_TO_PURCHASE_SQL, awkward_tables)


def test_cart_matching_partitions_scale_with_batch_size(
    spark, configure, raw_of, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "4m",
        }
    )
    journeys = [{"product": n} for n in range(100)] + [
        {"product": None},
        {"session": None},
    ]
    steps = [(0, "cart"), (5, "purchase"), (5, "purchase"), (None, "purchase")]
    raw_df = raw_of([event(*step, **journey) for journey in journeys for step in steps])
    job = CartMatches(spark, str(tmp_path))
    with mock.patch.object(DatePartitionedTable, "upsert") as upsert:
        job.store(job.changes(raw_df.repartition(10)), Batch("stream"))
    matches = upsert.call_args.args[0]
    assert get_shuffle_partition_counts(get_executed_plan(matches)) == {10}
    assert collect_sorted_rows(matches, "product_id", "seconds_to_purchase") == [
        (n, 5) for n in range(100)
    ]


@pytest.mark.parametrize("given, used", [("64m", 8 * 2**20), ("16k", 16 * 2**10)])
def test_materialize_in_small_tasks_preserves_caller_config_and_cache(
    spark, configure, given, used
):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    configure({key: given})
    cached = spark.range(1).cache()
    result = materialize_in_small_tasks(
        lambda df: df.selectExpr(df.sparkSession.conf.get(key)), cached
    )
    assert collect_sorted_rows(result) == [(used,)] and result.sparkSession is spark
    assert spark.conf.get(key) == given and cached.storageLevel.useMemory
    cached.unpersist()


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_duplicate_audit_preaggregates_and_drops_text_before_shuffle(raw_of):
    audit = quality._count_monthly_duplicates(
        raw_of([event(user=user % 10) for user in range(5000)])
    )
    shuffle_keys = " ".join(
        re.findall(r"hashpartitioning\(.*", get_executed_plan(audit))
    )
    assert not re.findall("event_time|category_code|brand|user_session", shuffle_keys)
    assert count_shuffled_rows(audit._jdf.queryExecution().executedPlan()) <= 20


def test_archive_is_not_shuffled_when_batch_is_too_large_to_broadcast(
    raw_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df = raw_of([event(user=user) for user in range(20_000)])
    incoming_df = raw_of([event(user=user) for user in range(-50, 50)])
    result = quality.mark_new_events(incoming_df, existing_df).select(
        "user_id", "is_new"
    )
    assert sorted(result.collect()) == [(user, user < 0) for user in range(-50, 50)]
    assert 0 < count_shuffled_rows(result._jdf.queryExecution().executedPlan()) < 1000


@pytest.mark.parametrize("words", [1, 2**20])
def test_archive_prefilter_keeps_duplicate_detection_exact(raw_of, monkeypatch, words):
    monkeypatch.setattr(quality, "_FILTER_WORDS", words)
    equal_prices = [
        (0.0, -0.0),
        (float("nan"), -float("nan")),
        (None, None),
        (1.5, 1.5),
    ] * 100
    existing_df = raw_of(
        [event(user=n, price=price) for n, (price, _) in enumerate(equal_prices[:200])]
    )
    incoming_df = raw_of(
        [event(user=n, price=price) for n, (_, price) in enumerate(equal_prices)]
    )
    downcast_df = incoming_df.withColumn("user_id", col("user_id").cast("int"))
    result = quality.mark_new_events(downcast_df, existing_df)
    assert collect_sorted_rows(result, "user_id", "is_new") == [
        (n, n >= 200) for n in range(400)
    ]


def test_candidate_partitions_are_sized_by_output_row_count(spark):
    affinities = spark.range(8000).selectExpr(
        "id AS user_id", "'a' AS chart", "1 taste", "0 owned"
    )
    positions = recommendations._generate_candidate_positions(affinities, k=1000)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            positions.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 8_000_000 and max(partition_sizes) < 600_000


def test_top_positions_are_not_shuffled_when_rankings_are_too_large_to_broadcast(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    rankings = spark.range(10_000).selectExpr(
        "'a' AS chart", "id AS place", "-id AS product_id"
    )
    positions = spark.range(200_000).selectExpr(
        "'a' AS chart", "if(id < 10000, id, id % 10) AS place"
    )
    joined = recommendations._join_ranked_products(positions, rankings, k=10).where(
        "product_id = -place"
    )
    assert joined.toArrow().num_rows == 200_000
    assert count_shuffled_rows(joined._jdf.queryExecution().executedPlan()) <= 20_000
