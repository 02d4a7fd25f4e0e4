import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count_distinct, lit, when

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tillscope.llm import queries
from tillscope.llm.sharding import SKEW_FACTOR, assign_shards, plan_ranges, write_shards


def bytes_per_shard(sharded_df):
    """Return the total bytes per shard, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, size in collect_sorted_rows(sharded_df, "shard", "slot", "size"):
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return sizes


def test_sample_corpus_shards_are_balanced(spark, corpus_tables):
    rows = read_rows(corpus_tables, "documents", "doc_id", "text")
    result_df = queries.document_shards(spark, corpus_tables)
    encoded = [(doc_id, text.encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows(result_df.select("doc_id", "size", "text_crc32", "law"), expected)
    sizes = bytes_per_shard(result_df)
    assert sizes == pytest.approx(dict.fromkeys(range(8), sizes.total() / 8), rel=0.05)


def test_only_skewed_duplicate_group_is_split_across_shards(spark):
    rows = [
        (n, generate_text("hot" if n % 3 == 0 else n // 6, 20)) for n in range(6000)
    ]
    sharded_df = assign_shards(create_df(spark, rows), 6, ranges_per_shard=64)
    sizes = bytes_per_shard(sharded_df)
    assert sizes == pytest.approx(
        dict.fromkeys(range(6), sizes.total() / 6), rel=SKEW_FACTOR / 64
    )
    shard_counts_df = sharded_df.groupBy("text").agg(
        count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shard_counts_df.filter("shards > 1"), "text") == [
        (generate_text("hot", 20),)
    ]

    reordered_df = assign_shards(
        create_df(spark, rows[::-1]).repartition(5), 6, ranges_per_shard=64
    )
    assert collect_sorted_rows(reordered_df) == collect_sorted_rows(sharded_df)


def test_ranges_exceeding_max_rows_are_split(spark):
    size_col = when(col("id") < 5000, 1).otherwise(100_000)
    keys_df = spark.range(5200).select(col("id") * 10**6, lit(1), size_col)
    ranges = plan_ranges(keys_df.toDF("key", "rows", "bytes"), planned=8, max_rows=300)
    assert ranges.rows.sum() == 5200 and ranges.rows.max() <= 300


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    documents_df = with_conflicting_columns(create_df(spark, make_edge_case_rows()))
    write_shards(assign_shards(documents_df, 4), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(stored_df.columns) == set(documents_df.columns)
    assert set(bytes_per_shard(stored_df)) <= {0, 1, 2, 3}
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "mine")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(stored_df.select("doc_id", "text", "size", "_order"), expected)
