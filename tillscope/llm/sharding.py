"""Byte-balanced sharding using sample-based range partitioning.

Each row gets a hash key. Quantiles of a size-weighted sample split the key space into many more
ranges than shards. Exact statistics are computed per range, oversized ranges are resampled and
split again, and contiguous ranges are grouped into shards. Rows are sorted and numbered per range,
so no task ever holds a whole shard.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillscope.functions.columns import unique_column_name
from tillscope.llm.columns import to_utf8_bytes
from tillscope.workspace import Workspace

# A key is the text hash followed by the id hash, so duplicate texts sort together.
TEXT_KEYS = 1 << 38
KEYS_PER_TEXT = 1 << 24
SAMPLES_PER_RANGE = 16
# A range is oversized when it exceeds this multiple of its target byte size.
SKEW_FACTOR = 3
MIN_SUBRANGES = 4


class Ranges(NamedTuple):
    """Per-range statistics, where ``splitters[i]`` is the exclusive upper bound of range i."""

    splitters: np.ndarray
    rows: np.ndarray
    bytes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def _lookup_range_value(
    spark: SparkSession, key: Column, splitters: np.ndarray, values: np.ndarray
) -> Column:
    """Look up the entry of ``values`` for the range containing ``key``."""
    broadcast_lookup = spark.sparkContext.broadcast((splitters, values))

    @arrow_udf(from_arrow_type(pa.from_numpy_dtype(values.dtype)))
    def lookup_values(keys: pa.Array) -> pa.Array:
        boundaries, range_values = broadcast_lookup.value
        return pa.array(
            range_values[np.searchsorted(boundaries, keys.to_numpy(), side="right")]
        )

    return lookup_values(key)


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> Ranges:
    range_ids = np.arange(len(splitters) + 1)
    stats_table = (
        keys_df.select(
            "*",
            _lookup_range_value(
                keys_df.sparkSession, keys_df.key, splitters, range_ids
            ).alias("range"),
        )
        .groupBy("range")
        .agg(F.sum("rows"), F.sum("bytes"), F.min("key"), F.max("key"))
        .toArrow()
    )
    stats = np.zeros((4, len(range_ids)), np.int64)
    stats[:, stats_table["range"].to_numpy()] = [
        column.to_numpy() for column in stats_table.columns[1:]
    ]
    return Ranges(splitters, *stats)


def _compute_quantile_splitters(
    keys: np.ndarray, weights: np.ndarray, n_subranges: int, min_key: int, max_key: int
) -> np.ndarray:
    """Compute splitters for one range, at least one of which has rows on both sides.

    Splitters fall between distinct texts, unless the range contains only duplicates of one text.
    """
    step = KEYS_PER_TEXT if min_key // KEYS_PER_TEXT < max_key // KEYS_PER_TEXT else 1
    fallback = np.array([max_key // step * step])
    if not len(keys):
        return fallback
    cdf = weights.cumsum() / weights.sum()
    quantiles = keys[np.searchsorted(cdf, np.arange(1, n_subranges) / n_subranges)]
    starts, counts = np.unique(quantiles // step * step, return_counts=True)
    # Isolate a hot key or text that spans several quantiles in its own range.
    splitters = np.concatenate([starts, starts[counts > 1] + step])
    splitters = splitters[(min_key < splitters) & (splitters <= max_key)]
    return splitters if len(splitters) else fallback


def _subdivide_ranges(
    keys_df: DataFrame, ranges: Ranges, n_subranges: np.ndarray, seed: int
) -> np.ndarray:
    """Return splitters that divide range i into about ``n_subranges[i]`` byte-balanced parts."""
    sampling_rates = n_subranges * SAMPLES_PER_RANGE / np.maximum(ranges.bytes, 1)
    probability = keys_df.bytes * _lookup_range_value(
        keys_df.sparkSession, keys_df.key, ranges.splitters, sampling_rates
    )
    uniform = xxhash64("key", lit(seed)) / 2.0**64 + 0.5
    sample = (
        keys_df.where(uniform < probability)
        .select("key", "bytes")
        .toArrow()
        .sort_by("key")
    )
    sampled_keys = sample["key"].to_numpy()
    sizes = sample["bytes"].to_numpy()
    splitters = [ranges.splitters]
    for index in np.flatnonzero(n_subranges):
        min_key = ranges.lowest[index]
        max_key = ranges.highest[index]
        range_slice = slice(*np.searchsorted(sampled_keys, [min_key, max_key + 1]))
        # Inverse probability weighting: a key's bytes divided by its inclusion probability.
        weights = np.maximum(sizes[range_slice], 1 / sampling_rates[index])
        splitters += [
            _compute_quantile_splitters(
                sampled_keys[range_slice], weights, n_subranges[index], min_key, max_key
            )
        ]
    return np.unique(np.concatenate(splitters))


def plan_ranges(keys_df: DataFrame, planned: int, max_rows: int) -> Ranges:
    """Split a table of ``rows`` and ``bytes`` per distinct ``key`` until no range is oversized.

    Only about ``SAMPLES_PER_RANGE`` sampled keys and a few statistics per range are collected to
    the driver. A single key is never split.
    """
    splitters = np.empty(0, np.int64)
    for iteration in count():
        ranges = _compute_range_stats(keys_df, splitters)
        load = ranges.bytes / max(ranges.bytes.sum(), 1) * planned
        needs_split = (load > SKEW_FACTOR) | (ranges.rows > max_rows) | (iteration == 0)
        needs_split &= ranges.lowest < ranges.highest
        if not needs_split.any():
            return ranges
        n_subranges = np.ceil(np.maximum(load, 2 * ranges.rows / max_rows)).clip(
            min=MIN_SUBRANGES
        )
        splitters = _subdivide_ranges(
            keys_df, ranges, n_subranges.astype(np.int64) * needs_split, iteration
        )


def assign_shards(
    documents: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranges_per_shard: int = 128,
    max_range_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, a gapless row index within the shard.

    ``size`` is the text's UTF-8 byte length plus one, so null or empty text has size one. A shard
    deviates from its target size by at most a fraction ``3 / ranges_per_shard``, or else by the
    largest row including its duplicates. Reduce ``ranges_per_shard`` for tens of thousands of
    shards, because the plan holds ``shards * ranges_per_shard`` ranges in memory.

    Duplicate texts get adjacent slots and span shards only if they overflow a range. Rows with
    the same text and id (including nulls) stay together, each with its own slot. Some shards may
    be empty for small inputs. The result is independent of input row order.
    """
    if min(shards, ranges_per_shard, max_range_rows) < 1:
        raise ValueError("shards, ranges_per_shard and max_range_rows must be positive")
    spark = documents.sparkSession
    size = length(to_utf8_bytes(text_column)).cast("long") + 1
    text_key = pmod(xxhash64(text_column), lit(TEXT_KEYS))
    key = text_key * KEYS_PER_TEXT + pmod(xxhash64(id_column), lit(KEYS_PER_TEXT))
    keys_df = (
        documents.select(key.alias("key"), size.alias("size"))
        .groupBy("key")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    )
    with Workspace(spark, "shard-keys") as workspace:
        ranges = plan_ranges(
            workspace.save(keys_df), shards * ranges_per_shard, max_range_rows
        )

    midpoints = (ranges.bytes.cumsum() - ranges.bytes / 2) / max(ranges.bytes.sum(), 1)
    shard_ids = np.minimum(midpoints * shards, shards - 1).astype(np.int32)
    row_offsets = ranges.rows.cumsum() - ranges.rows
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    sort_column = unique_column_name(documents, "_order")
    assigned_df = documents.withColumns(
        {
            sort_column: struct(key, col(id_column)),
            "size": size,
            "shard": _lookup_range_value(spark, key, ranges.splitters, shard_ids),
            "slot": _lookup_range_value(spark, key, ranges.splitters, slot_offsets),
        }
    )
    # The shard and slot offset together uniquely identify a range.
    index_in_range = (
        row_number().over(Window.partitionBy("shard", "slot").orderBy(sort_column)) - 1
    )
    return assigned_df.withColumn("slot", col("slot") + index_in_range).drop(
        sort_column
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
