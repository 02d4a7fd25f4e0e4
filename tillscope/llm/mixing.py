"""Mix sources to target weights with exact word counts, using only built-in expressions.

Each document has a pseudo-random key. A source's documents are range-partitioned by that key, and a
running word count across the partitions finds the cutoff document that exhausts its budget.
This yields one row per source, so the texts themselves never need to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillscope.functions.columns import integer_divide, unique_column_name
from tillscope.llm.columns import text_or_empty
from tillscope.operators.joins import null_safe_join
from tillscope.operators.ranking import with_preceding_total
from tillscope.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]++"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*+"
MAX_EPOCHS = 3


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, cycling over sources in code point order, nulls last."""
    sources = documents.select(col(source_column).alias("source")).distinct()
    order = [asc_nulls_last("source")]
    ranked = with_preceding_total(
        sources.withColumn("all", lit(0)), "all", order, lit(1)
    )
    index = (col("preceding") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, weight_cycle)))[index].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        (new_rate,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_rate is None or new_rate <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = new_rate


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each ``source`` with its ``quota`` struct.

    A quota covers ``epochs`` full passes, one more copy of every document with a key below
    ``cut``, and ``part`` words of the document at ``cut``.
    """
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_join(source_sizes, weights, ["source"], "left")
    sources = materialize(weighted.withColumn("weight", greatest("weight", lit(0.0))))
    budget = F.round("target").cast("long")
    epoch_words = greatest("source_size", lit(1))
    sources = _with_targets(sources, share, max_epochs).withColumns(
        {"epochs": integer_divide(budget, epoch_words), "rest": budget % epoch_words}
    )

    key_totals = (
        doc_sizes.filter(col("size") > 0)
        .groupBy("source", "key")
        .agg(F.sum("size").alias("words"), count("*").alias("repeats"))
    )
    remaining_words = col("rest") - col("preceding")
    cutoffs = (
        null_safe_join(
            with_preceding_total(key_totals, "source", ["key"], col("words")),
            sources,
            ["source"],
        )
        .filter((remaining_words >= 0) & (remaining_words < col("words")))
        .select("source", "key", integer_divide(remaining_words, col("repeats")))
        .toDF("source", "cut", "part")
    )
    quota = struct("source_size", "target", "epochs", "cut", "part").alias("quota")
    return materialize(
        null_safe_join(sources, cutoffs, ["source"], "left").select("source", quota)
    )


def _key(id_column: str, text_column: str, seed: int) -> Column:
    return xxhash64(lit(seed), id_column, text_column)


def _compute_document_sizes(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    seed: int,
) -> DataFrame:
    return materialize(
        documents.select(
            col(id_column).alias("id"),
            col(source_column).alias("source"),
            _key(id_column, text_column, seed).alias("key"),
            regexp_count(text_or_empty(text_column), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )


def _full_copy_count(key: Column, quota: Column) -> Column:
    return quota.epochs + when(key < quota.cut, 1).otherwise(0)


def _partial_copy_word_count(key: Column, quota: Column) -> Column:
    return when(key == quota.cut, quota.part).otherwise(0)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

    Sizes count words separated by ASCII whitespace; null text has size 0. The budget is ``share``
    of all words, allocated by ``weights``, a table of ``source`` and ``weight``. Each target is
    capped at ``max_epochs`` times its source's size, and the excess goes to the other sources.
    ``taken`` includes repeats and sums to each source's target, rounded to a whole word.

    Null is treated as a regular source. Sources without a positive weight contribute nothing.
    Duplicate rows (same source, id and text) are treated identically: at the cutoff, they split the
    remaining words equally, rounded down. The result depends on the data and seed, not row order.
    """
    doc_sizes = _compute_document_sizes(
        documents, id_column, text_column, source_column, seed
    )
    key, quota = col("key"), col("quota")
    words_taken = _full_copy_count(key, quota) * col("size") + _partial_copy_word_count(
        key, quota
    )
    return null_safe_join(
        doc_sizes, _compute_quotas(doc_sizes, weights, share, max_epochs), ["source"]
    ).select(
        col("id").alias(id_column),
        "size",
        "quota.source_size",
        "quota.target",
        words_taken.alias("taken"),
        "source",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    epoch_column: str | None = None,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per copy of a document.

    The copy that exhausts a source's budget is truncated to the remaining word count. Documents
    with no words are dropped. If set, ``epoch_column`` holds each row's zero-based copy index.
    """
    doc_sizes = _compute_document_sizes(
        documents, id_column, text_column, source_column, seed
    )
    quota_column = unique_column_name(documents, "_quota")
    index_column = unique_column_name(documents, "_use")
    quotas = _compute_quotas(doc_sizes, weights, share, max_epochs).toDF(
        source_column, quota_column
    )
    key = _key(id_column, text_column, seed)
    quota = col(quota_column)
    copy_index = col(index_column)
    full_copies = _full_copy_count(key, quota)
    partial_words = _partial_copy_word_count(key, quota)
    num_copies = full_copies + (partial_words > 0).cast("long")
    prefix_pattern = format_string(
        f"^(?:{WHITESPACE_PATTERN}{WORD_PATTERN}){{%d}}+", partial_words
    )
    text = when(copy_index < full_copies, col(text_column)).otherwise(
        regexp_substr(text_column, prefix_pattern)
    )
    return (
        null_safe_join(
            documents.filter(col(text_column).rlike(WORD_PATTERN)),
            quotas,
            [source_column],
        )
        .withColumn(
            index_column,
            explode(when(num_copies > 0, sequence(lit(0), num_copies - 1))),
        )
        .withColumns(
            {text_column: text} | ({epoch_column: copy_index} if epoch_column else {})
        )
        .drop(quota_column, index_column)
    )
