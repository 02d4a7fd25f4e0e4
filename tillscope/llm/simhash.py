"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints follow Charikar (2002). The bit masks follow Pagh (2016), "Locality-sensitive Hashing
without False Negatives": every pair within the radius collides under some mask, so none is missed.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    struct,
)

from tillscope.functions.columns import unique_column_name
from tillscope.llm.columns import row_key, to_utf8_bytes
from tillscope.llm.tasks import apply_to_rows
from tillscope.operators.components import find_connected_components
from tillscope.operators.joins import null_safe_join
from tillscope.workspace import Workspace, materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
BUCKET_LIMIT = 1024
# With this many unmasked bits or fewer, a bucket holds at most 65,536 distinct fingerprints.
FREE_BITS_THRESHOLD = 16
SHINGLE_BATCH_SIZE = 1 << 15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        stop = min(start + SHINGLE_BATCH_SIZE, n_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + n : stop + n] for n in range(width)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the strict bitwise majority of XXH64 shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Text shorter than ``shingle_words``
    words forms a single shingle. Null or blank text hashes to zero.
    """
    return apply_to_rows(
        partial(_simhash, shingle_words=shingle_words),
        "long",
        to_utf8_bytes(text_column),
    )


def build_covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Build masks (longs) such that any ``radius`` bits outside ``parent_mask`` are unset in one.

    Each free bit gets a non-zero label of ``radius + 1`` bits, and mask v includes the bits whose
    label has an odd dot product with v. Any ``radius`` labels span a proper subspace over GF(2),
    so some v is orthogonal to all of them.
    """
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not parent_mask >> bit & 1]
    masks = []
    for vector in labels:
        selected_bits = (
            bit
            for bit, label in zip(free_bits, cycle(labels))
            if (label & vector).bit_count() % 2
        )
        mask = parent_mask % 2**BITS | sum(1 << bit for bit in selected_bits)
        masks.append(int.from_bytes(mask.to_bytes(BITS // 8), signed=True))
    return masks


def _assign_buckets(df: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket per covering mask that refines its current mask."""
    map_entries_sql = ", ".join(
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in build_covering_masks(radius, mask))})"
        for mask in masks
    )
    exploded_df = df.select(
        "bits", explode(expr(f"map({map_entries_sql})[mask]")).alias("mask")
    )
    return exploded_df.withColumn("bucket", col("bits").bitwiseAND(col("mask")))


def _find_spanning_edges(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Return edges from bucket members to their component's minimum at the given Hamming radius."""
    unvisited = np.sort(np.array(members, np.int64))
    edges = []
    while len(unvisited) > 1:
        component, unvisited = [int(unvisited[0])], unvisited[1:]
        for member in component:
            is_neighbour = (
                np.bitwise_count((unvisited ^ member).view(np.uint64)) <= radius
            )
            component += unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
        edges += [(member, component[0]) for member in component[1:]]
    return edges


def find_fingerprint_components(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Map each ``bits`` value that has a near neighbour to its component's minimum, ``root``.

    Buckets with more than ``bucket_limit`` distinct values are re-bucketed on their free bits,
    which roughly halves those bits, unless so few remain that they already bound the bucket size.
    Only bounded buckets are aggregated, and each produces fewer edges than it has members.
    """
    find_edges = partial(_find_spanning_edges, radius=radius)
    edges = apply_to_rows(
        find_edges, "array<struct<high: long, low: long>>", col("members")
    )
    is_oversized = (col("count") > bucket_limit) & (
        BITS - bit_count("mask") > FREE_BITS_THRESHOLD
    )
    with Workspace(fingerprints.sparkSession, "buckets") as workspace:
        distinct_df = workspace.save(fingerprints.select("bits").distinct())
        pending_df, masks, bucket_dfs = distinct_df.withColumn("mask", lit(0)), [0], []
        while masks:
            bucketed_df = _assign_buckets(pending_df, masks, radius)
            sizes_df = (
                bucketed_df.groupBy("mask", "bucket").count().filter(col("count") > 1)
            )
            candidates_df = workspace.save(
                null_safe_join(bucketed_df, sizes_df, ["mask", "bucket"])
            )
            bounded_buckets = candidates_df.filter(~is_oversized).groupBy(
                "mask", "bucket"
            )
            bucket_dfs.append(bounded_buckets.agg(collect_set("bits").alias("members")))
            pending_df = candidates_df.filter(is_oversized)
            # Safe to collect: the number of possible masks depends on the radius, not the data.
            masks = [row.mask for row in pending_df.select("mask").distinct().collect()]
        all_buckets_df = reduce(DataFrame.union, bucket_dfs)
        return find_connected_components(
            all_buckets_df.select(inline(edges)).distinct()
        ).toDF("bits", "root")


def _with_roots(df: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Add the connected component's ``root`` to a narrow DataFrame with a ``bits`` column."""
    with Workspace(df.sparkSession, "fingerprints") as workspace:
        df = workspace.save(df)
        joined_df = null_safe_join(
            df, find_fingerprint_components(df, radius, bucket_limit), ["bits"], "left"
        )
        return materialize(joined_df.withColumn("root", coalesce("root", "bits")))


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return only the id, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    component's minimum id. Null and empty texts have fingerprint zero and are matched as usual.
    Duplicate rows are preserved. ``component_id`` is null only if all the component's ids are null.
    """
    bits = fingerprint(text_column, shingle_words).alias("bits")
    roots_df = _with_roots(
        documents.select(col(id_column).alias("id"), bits), radius, bucket_limit
    )
    component_ids_df = roots_df.groupBy("root").agg(F.min("id").alias("component_id"))
    return null_safe_join(roots_df, component_ids_df, ["root"]).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`.

    A null id is kept only if its group has no non-null id. Duplicate rows are reduced to one.
    """
    key = row_key(id_column, text_column)
    bits = fingerprint(text_column, shingle_words)
    roots_df = _with_roots(
        documents.select(key.alias("key"), bits.alias("bits")), radius, bucket_limit
    )
    key_column = unique_column_name(documents, "_row")
    canonical_row = F.min(struct(isnull("key.id").alias("nameless"), "key", "count"))
    key_counts_df = roots_df.groupBy("root", "key").count()
    canonical_df = materialize(
        key_counts_df.groupBy("root").agg(canonical_row.alias("kept")).select("kept.*")
    )
    result_df = documents.withColumn(key_column, key)
    result_df = result_df.join(
        canonical_df.select(canonical_df.key.alias(key_column)), key_column, "left_semi"
    )
    # Skip the cost of deduplicating full rows unless a retained key has duplicates.
    has_duplicates = not canonical_df.filter(col("count") > 1).isEmpty()
    return (
        result_df.dropDuplicates([key_column]) if has_duplicates else result_df
    ).drop(key_column)
