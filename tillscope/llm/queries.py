"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tillscope.llm.columns import to_utf8_bytes
from tillscope.llm.decontamination import benchmark_overlap
from tillscope.llm.html.consensus import extract_main_text
from tillscope.llm.language import identify_language, train_language_model
from tillscope.llm.mixing import assign_cyclic_weights, plan_mix
from tillscope.llm.neighbours.search import nearest_neighbours
from tillscope.llm.pii.detection import find_personal_data
from tillscope.llm.pii.kinds import RULE_KINDS
from tillscope.llm.secret_scan import RULES, find_secrets
from tillscope.llm.sharding import assign_shards
from tillscope.llm.simhash import find_near_duplicate_groups
from tillscope.llm.spans import count_kind, format_spans, filter_rule_spans
from tillscope.llm.token_counts import COUNTS, count_tokens, read_vocabulary

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
NEIGHBOURS = 5
QUERY_SPACING = 50
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    is_held_out = crc32(to_utf8_bytes("doc_id")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component (Hamming radius 3)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards and add a checksum.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard moves every
    boundary. Null text is checksummed as empty bytes, which gives zero.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksummed_df = documents.withColumn("text_crc32", crc32(to_utf8_bytes("text")))
    return assign_shards(checksummed_df, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _build_span_report(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based spans, plus all spans as a string."""
    rule_spans = filter_rule_spans(col("spans"))
    return spans_df.select(
        "doc_id",
        *(count_kind(rule_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and other random-looking tokens in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")), RULES
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of addresses, card and phone numbers and other PII in each document."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir, "documents")), RULE_KINDS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts
    JOIN (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item)
      ON width > 0 AND (NOT is_item OR width = least(len(words), 13))
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
          FROM runs d JOIN runs i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a corpus-sized mix with source weights 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using a multilingual vocabulary."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, read_vocabulary(VOCABULARY)).select(
        "doc_id", *COUNTS
    )
