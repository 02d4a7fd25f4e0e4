"""Duplicate detection. These functions take raw rows, as events are compared before cleaning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from tillscope.functions.money import amount_paid
from tillscope.functions.time import month_of, month_start
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import prepare_events
from tillscope.schema import EVENT_KEY_COLUMNS, RAW_EVENT_SCHEMA
from tillscope.workspace import materialize_in_small_tasks

# Maximum Bloom filter size in 64-bit words, regardless of the number of incoming events.
_FILTER_WORDS = 2**20
_BITS_PER_EVENT = 4


def duplicate_audit(raw_events: DataFrame) -> DataFrame:
    """Report monthly rows and turnover before and after deduplication, and max copies per event.

    Duplicates are identified by the SHA-256 of all their columns, to avoid shuffling strings.
    """
    return materialize_in_small_tasks(_count_monthly_duplicates, raw_events)


def _with_sha256(raw_events: DataFrame) -> DataFrame:
    """Add a ``sha256`` hash of each event's canonical encoding, which only duplicates share."""
    events = raw_events.select(*EVENT_KEY_COLUMNS)
    fields = []
    for name, dtype in events.dtypes:
        # Adding zero normalizes -0.0 to 0.0, which is the same price.
        value = col(name) + 0 if dtype in ("float", "double") else col(name)
        if dtype == "string":
            # A length prefix distinguishes null from "", and embedded commas from delimiters.
            fields += [coalesce(octet_length(value), lit(-1)).cast("string"), value]
        else:
            fields.append(coalesce(value.cast("string"), lit("")))
    return events.withColumn("sha256", unhex(sha2(concat_ws(",", *fields), 256)))


def _count_monthly_duplicates(raw_events: DataFrame) -> DataFrame:
    return (
        prepare_events(_with_sha256(raw_events))
        .groupBy("sha256", month_start(), amount_paid().alias("paid"))
        .agg(count("*").alias("copies"))
        .groupBy(month_of("month"))
        .agg(
            F.sum("copies").alias("num_rows"),
            count("*").alias("distinct_rows"),
            F.max("copies").alias("max_copies"),
            F.sum(col("paid") * col("copies")).alias("turnover"),
            F.sum("paid").alias("distinct_turnover"),
        )
    )


def _with_bloom_filter_bits(raw_events: DataFrame) -> DataFrame:
    """Add each event's Bloom filter word index (``word``) and bitmask (``bits``)."""
    digest = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in RAW_EVENT_SCHEMA)
    )
    bit_positions = (
        shiftrightunsigned("digest", 58 - 6 * n) % 64 for n in range(_BITS_PER_EVENT)
    )
    bitmasks = (
        call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
        for p in bit_positions
    )
    # The single-element explode stops the optimizer from recomputing the hash for every reference.
    return raw_events.select(
        *EVENT_KEY_COLUMNS, explode(array(digest)).alias("digest")
    ).select(
        *EVENT_KEY_COLUMNS,
        pmod("digest", lit(_FILTER_WORDS)).alias("word"),
        reduce(Column.bitwiseOR, bitmasks).alias("bits"),
    )


def _apply_bloom_filter(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all stored events that match an incoming event, plus possible false positives."""
    words = _with_bloom_filter_bits(incoming).groupBy("word").agg(bit_or("bits"))
    bloom_filter = broadcast(words.toDF("filter_word", "filter_bits"))
    all_bits_set = col("filter_bits").bitwiseAND(col("bits")) == col("bits")
    return (
        _with_bloom_filter_bits(stored)
        .join(
            bloom_filter,
            (col("word") == col("filter_word")) & all_bits_set,
            "left_semi",
        )
        .select(*EVENT_KEY_COLUMNS)
    )


def mark_new_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true for incoming events that are not already stored.

    A plain join would shuffle all stored rows once the incoming batch is too large to broadcast,
    so a Bloom filter of the batch prefilters them map-side. The remaining candidates are compared
    in full, so a saturated filter costs time but never changes the result.
    """
    candidates = _apply_bloom_filter(stored, incoming)
    matches = null_safe_join(
        candidates, incoming.select(*EVENT_KEY_COLUMNS), EVENT_KEY_COLUMNS, "left_semi"
    )
    existing = matches.distinct().withColumn("is_new", lit(False))
    return null_safe_join(incoming, existing, EVENT_KEY_COLUMNS, "left").fillna(
        {"is_new": True}
    )
