"""Detect benchmark contamination in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, all of which must appear in any document
that contains the window. With shingles ordered by ascending frequency, it is therefore enough to
join on a prefix of length one (Chaudhuri et al., 2006; Xiao et al., 2008). The steps are:

1. Count benchmark shingles across the corpus and select the rarest shingle in each window.
2. Join these prefixes to their occurrences in the documents.
3. Prune candidate pairs by document length and shingle position.
4. Verify each candidate word by word, so hash collisions cannot affect the result.

Full documents are never shuffled. Tasks emit only the shingles that pass a size-bounded bitmap
filter, each with a few words of context. A benchmark that saturates the bitmap produces more
candidates but the same results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillscope.functions.columns import unique_column_name
from tillscope.llm.columns import row_key, to_utf8_bytes
from tillscope.llm.tasks import apply_to_rows, iter_values
from tillscope.operators.joins import null_safe_join
from tillscope.workspace import Workspace, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATED_PERCENT = 5
BITS_PER_SHINGLE = 1024
# Measured in 64-bit cells. Caps the broadcast bitmap at 32 MB.
MAX_BITMAP_CELLS = 1 << 22
HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_FOLD = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

WINDOWS_TYPE = "array<struct<words: array<binary>, shingles: array<long>>>"
SCAN_TYPE = """struct<n_words: long,
    probes: array<struct<shingle: long, position: int, lead: int, context: array<binary>>>>"""


def _tokenize_and_hash(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Split text into normalized words and return them with their hashes."""
    words = text.translate(_FOLD).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return words, hashes.view(np.int64)


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the ``width``-word shingle starting at each position."""
    shingles = hashes
    for shift in range(1, width):
        shingles = shingles[:-1] * HASH_MULTIPLIER + hashes[shift:]
    return shingles


def _extract_windows(
    text: bytes, window_words: int
) -> list[tuple[list[bytes], list[int]]]:
    words, hashes = _tokenize_and_hash(text)
    length = min(window_words, len(words))
    width = min(SHINGLE_WORDS, length)
    shingles = _hash_shingles(hashes, width).tolist()
    starts = range(len(words) - length + 1) if words else ()
    return [
        (words[pos : pos + length], shingles[pos : pos + length - width + 1])
        for pos in starts
    ]


class ShingleFilter:
    """Broadcast bitmap filter on a table's ``shingle`` column, with no false negatives."""

    def __init__(self, table: DataFrame):
        width = least(size("words"), lit(SHINGLE_WORDS))
        n_shingles, self.widths = table.agg(count("*"), collect_set(width)).first()
        n_cells = min(
            1 << (n_shingles * BITS_PER_SHINGLE // 64).bit_length(), MAX_BITMAP_CELLS
        )
        cells = (
            table.groupBy(
                shiftright("shingle", 6).bitwiseAND(n_cells - 1).alias("cell")
            )
            .agg(bit_or(expr("shiftleft(1L, int(shingle & 63))")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(n_cells, np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self.bitmap = table.sparkSession.sparkContext.broadcast(bitmap)

    def search(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shingle width with the positions and hashes that pass the filter."""
        bitmap = self.bitmap.value
        for width in self.widths:
            shingles = _hash_shingles(hashes, width)
            cells = bitmap[(shingles >> 6) & (len(bitmap) - 1)]
            (positions,) = ((cells >> (shingles & 63)) & 1).nonzero()
            yield width, positions, shingles[positions]


def _count_corpus_shingles(texts: DataFrame, bitmap_filter: ShingleFilter) -> DataFrame:
    """Return the corpus frequency (``uses``) of each ``shingle`` that passes the filter."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [np.empty(0, np.int64)]
            for text in iter_values(batch["text"]):
                matches += [
                    shingles
                    for _, _, shingles in bitmap_filter.search(
                        _tokenize_and_hash(text)[1]
                    )
                ]
            batch_counts = np.unique(np.concatenate(matches), return_counts=True)
            yield pa.record_batch(list(batch_counts), ["shingle", "uses"])

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct window's ``words``, rarest ``shingle`` and shingle ``offset``.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    unique_windows = windows.select("words", "shingles").distinct()
    shingles = unique_windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    counts = _count_corpus_shingles(texts, ShingleFilter(shingles))
    sort_key = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    return (
        null_safe_join(shingles, counts, ["shingle"], "left")
        .groupBy("words")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.uses") > 0)
        .select("words", "rarest.shingle", "rarest.offset")
    )


def _scan(
    text: bytes, prefixes: ShingleFilter, window_words: int
) -> tuple[int, list[tuple]]:
    """Return the word count and candidate prefix shingles, with context to verify each window."""
    words, hashes = _tokenize_and_hash(text)
    probes = []
    for width, positions, shingles in prefixes.search(hashes):
        # A shorter shingle already spans the entire item, so it needs no extra context.
        context_size = window_words - width if width == SHINGLE_WORDS else 0
        for pos, shingle in zip(positions.tolist(), shingles.tolist()):
            n_before = min(context_size, pos)
            probes.append(
                (
                    shingle,
                    pos,
                    n_before,
                    words[pos - n_before : pos + width + context_size],
                )
            )
    return len(words), probes


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``words`` for each exact window match."""
    probes = scanned.select("key", "n_words", inline("probes"))
    length = size("words")
    start = col("position") - col("offset")
    in_bounds = (col("offset") <= col("lead")) & (start + length <= col("n_words"))
    candidate = when(
        in_bounds, F.slice("context", col("lead") - col("offset") + 1, length)
    )
    return (
        null_safe_join(probes, prefixes, ["shingle"])
        .filter(candidate == col("words"))
        .select("key", start.alias("start"), (start + length).alias("end"), "words")
        .distinct()
    )


def _aggregate_hits(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the words covered by matches and collect the matched item IDs for each ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    increments = occurrences.withColumn("fresh", n_new_words)
    coverage = increments.groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    window_items = windows.select("words", "item_id").distinct()
    matched_items = (
        null_safe_join(
            occurrences.select("key", "words").distinct(), window_items, ["words"]
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return coverage.join(matched_items, "key")


def _compute_overlap(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Map each (``key``, ``text``) row to ``key``, ``n_words``, ``n_hit`` and ``item_ids``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows_expr = apply_to_rows(
        partial(_extract_windows, window_words=window_words),
        WINDOWS_TYPE,
        to_utf8_bytes("text"),
    )
    with Workspace(texts.sparkSession, "benchmark") as workspace:
        windows = workspace.save(
            benchmark.select(col("item_id").cast("string"), inline(windows_expr))
        )
        prefixes = workspace.save(_select_rarest_shingles(windows, texts))
        scan_text = partial(
            _scan, prefixes=ShingleFilter(prefixes), window_words=window_words
        )
        scans = texts.select(
            "key", apply_to_rows(scan_text, SCAN_TYPE, texts.text).alias("scan")
        )
        scanned = materialize(scans.select("key", "scan.*"))
        hits = materialize(
            _aggregate_hits(
                workspace.save(_find_occurrences(scanned, prefixes)), windows
            )
        )
    return scanned.join(hits, "key", "left").select(
        "key",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        row_key(id_column, text_column), to_utf8_bytes(text_column)
    ).toDF("key", "text")


def _is_contaminated(percent: float) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return only the ID, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are sequences of ASCII
    alphanumeric or non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. ``n_hit`` counts the words
    covered by any window match. A document with matches is contaminated if they cover at least
    ``percent`` percent of its words. ``item_ids`` lists the matched items as sorted, distinct
    strings.

    Null texts have no words, never match and are not contaminated. Items with a null ID count
    towards ``n_hit`` but are omitted from ``item_ids``. Duplicate rows and rows with a null ID are
    each evaluated on their own text.
    """
    overlap = _compute_overlap(
        _select_keyed_texts(documents, id_column, text_column), benchmark, window_words
    )
    metrics = overlap.select(
        col("key.id").alias(id_column), "n_words", "n_hit", "item_ids"
    )
    return metrics.withColumn("contaminated", _is_contaminated(percent))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`benchmark_overlap` flags as contaminated."""
    overlap = _compute_overlap(
        _select_keyed_texts(documents, id_column, text_column), benchmark, window_words
    )
    join_key = unique_column_name(documents, "_row")
    contaminated_keys = materialize(
        overlap.filter(_is_contaminated(percent)).select(overlap.key.alias(join_key))
    )
    keyed_documents = documents.withColumn(join_key, row_key(id_column, text_column))
    return keyed_documents.join(contaminated_keys, join_key, "left_anti").drop(join_key)
