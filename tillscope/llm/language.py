"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text and shuffles only per-partition totals.
Prediction broadcasts the log-probability matrix and requires no shuffle.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from tillscope.llm.columns import to_utf8_bytes, with_struct_fields
from tillscope.llm.tasks import iter_values

UNDETERMINED = "und"
LONGEST_NGRAM = 4
CONTEXT = LONGEST_NGRAM - 1
CHARACTERS_AT_ONCE = 1 << 16
# Limit on languages times buckets. Caps the broadcast matrix at 128 MB.
MAX_MODEL_CELLS = 1 << 25
CODE_POINTS = 0x110000
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Parameters of a trained naive Bayes language classifier.

    ``log_probabilities`` has one row per language, in sorted order, and one column per hash bucket.
    ``alphabet`` is a code point mask that is false only for letters in scripts unseen in training.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    alphabet: np.ndarray


class NgramBatch(NamedTuple):
    """Sparse text-by-bucket matrix mapping ``rows[i]`` to ``buckets[:, starts[i]:starts[i+1]]``.

    A long text can span multiple entries in ``rows`` or multiple batches.
    ``characters`` holds the last code point of the n-grams in each column.
    """

    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    characters: np.ndarray

    def add_by_row(self, totals: np.ndarray, values: np.ndarray) -> None:
        np.add.at(
            totals, self.rows, np.add.reduceat(values.astype(np.float64), self.starts)
        )


def _hash_ngrams(
    rows: list[int], chunks: list[str], letter_mask: np.ndarray, hash_bits: int
) -> NgramBatch:
    """Hash the n-grams ending at or just after a letter, outside each chunk's context prefix."""
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
    is_letter = letter_mask[code_points]
    # Map ASCII digits, whitespace and punctuation to the same word boundary marker.
    code_points = code_points * (is_letter | (code_points > 127))
    is_ngram_end = is_letter | np.roll(is_letter, 1)
    chunk_starts = np.cumsum([0, *map(len, chunks[:-1])])
    is_ngram_end[chunk_starts[:, None] + np.arange(CONTEXT)] = False
    ends = np.flatnonzero(is_ngram_end)

    buckets = np.empty((LONGEST_NGRAM, len(ends)), np.intp)
    hashes = np.ones_like(code_points)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes + np.roll(code_points, shift)) * HASH_MULTIPLIER
        buckets[shift] = hashes[ends] >> (32 - hash_bits)
    starts = np.searchsorted(ends, chunk_starts)
    has_ngrams = np.diff(starts, append=len(ends)) > 0
    return NgramBatch(
        np.array(rows)[has_ngrams], starts[has_ngrams], buckets, code_points[ends]
    )


def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(CODE_POINTS, dtype=np.uint32).view("U1"))


def ngram_batches(texts: Iterable[bytes], hash_bits: int) -> Iterator[NgramBatch]:
    """Yield all hashed n-grams in batches whose size is bounded regardless of text length."""
    letter_mask = _build_letter_mask()
    rows, chunks, buffered_chars = [], [], 0
    for row, encoded in enumerate(texts):
        text = f"{' ' * CONTEXT}{encoded.decode(errors='replace').lower()} "
        for start in range(CONTEXT, len(text), CHARACTERS_AT_ONCE):
            rows.append(row)
            chunks.append(text[start - CONTEXT : start + CHARACTERS_AT_ONCE])
            buffered_chars += len(chunks[-1])
            if buffered_chars >= CHARACTERS_AT_ONCE:
                yield _hash_ngrams(rows, chunks, letter_mask, hash_bits)
                rows, chunks, buffered_chars = [], [], 0
    if rows:
        yield _hash_ngrams(rows, chunks, letter_mask, hash_bits)


def _count_ngrams(
    examples: DataFrame, languages: list[str], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language bucket counts and a mask of the code points that end an n-gram."""

    def allocate_counts() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a zeroed flat buffer with its language-by-bucket and code point views."""
        buffer = np.zeros((len(languages) << hash_bits) + CODE_POINTS, np.int64)
        return (
            buffer,
            buffer[:-CODE_POINTS].reshape(-1, 1 << hash_bits),
            buffer[-CODE_POINTS:],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, counts, seen_chars = allocate_counts()
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for ngrams in ngram_batches(iter_values(texts), hash_bits):
                    np.add.at(
                        counts[languages.index(language)], ngrams.buckets.ravel(), 1
                    )
                    seen_chars[ngrams.characters] = 1
        cells = np.flatnonzero(buffer)
        yield pa.record_batch({"cell": cells, "count": buffer[cells]})

    totals = (
        examples.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    buffer, counts, seen_chars = allocate_counts()
    buffer[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts, seen_chars > 0


def _build_script_mask(seen_chars: np.ndarray) -> np.ndarray:
    """Build a code point mask of non-letters and letters from scripts present in ``seen_chars``."""
    letters = np.flatnonzero(_build_letter_mask())
    # The first word of a letter's Unicode name identifies its script.
    scripts = np.array(
        [
            unicodedata.name(chr(code_point), "?").split()[0]
            for code_point in letters.tolist()
        ]
    )
    alphabet = np.ones(CODE_POINTS, bool)
    alphabet[letters] = np.isin(scripts, np.unique(scripts[seen_chars[letters]]))
    return alphabet


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    hash_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on the full text of every row with a non-null label.

    Rows are not deduplicated. If there are no labelled rows, the model has no languages. Raises
    ``ValueError`` if ``2 ** hash_bits`` buckets per language would exceed ``MAX_MODEL_CELLS``.
    """
    examples = documents.select(
        col(label_column).cast("string").alias("language"),
        to_utf8_bytes(text_column).alias("text"),
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> hash_bits
    doc_counts = dict(examples.groupBy("language").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {hash_bits} hash_bits"
        )
    languages = sorted(doc_counts)
    counts, seen_chars = _count_ngrams(examples, languages, hash_bits)
    seen_buckets = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * max(seen_buckets.sum(), 1)
    # Zero out buckets unseen in training so they do not favor any language.
    log_probabilities = (np.log((counts + smoothing) / totals) * seen_buckets).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        tuple(languages), log_priors, log_probabilities, _build_script_mask(seen_chars)
    )


def _compute_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's per-language log-likelihoods and total and in-alphabet unigram counts."""
    log_likelihoods = np.zeros((len(log_probabilities), len(texts)))
    n_unigrams, n_in_alphabet = np.zeros((2, len(texts)))
    for ngrams in ngram_batches(
        iter_values(texts), log_probabilities.shape[1].bit_length() - 1
    ):
        np.add.at(
            n_unigrams,
            ngrams.rows,
            np.diff(ngrams.starts, append=ngrams.buckets.shape[1]),
        )
        ngrams.add_by_row(n_in_alphabet, alphabet.take(ngrams.characters))
        for language_sums, weights in zip(log_likelihoods, log_probabilities):
            ngrams.add_by_row(language_sums, weights.take(ngrams.buckets).sum(axis=0))
    return log_likelihoods.T, n_unigrams, n_in_alphabet


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    broadcast_model = spark.sparkContext.broadcast(
        (model.log_probabilities, model.alphabet)
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_likelihoods, n_unigrams, n_in_alphabet = _compute_log_likelihoods(
            texts, *broadcast_model.value
        )
        # Each character ends one n-gram of every length, so rescale to count it only once.
        logits = log_likelihoods / LONGEST_NGRAM + log_priors
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        # Discount unseen scripts, where hash collisions alone can produce a confident prediction.
        score = posterior * (n_in_alphabet / np.maximum(n_unigrams, 1))
        predictions = pa.array(
            labels[np.where(n_unigrams > 0, logits.argmax(axis=1), -1)], pa.string()
        )
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])

    return predict(to_utf8_bytes(text_column))


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and a ``score`` from 0 to 1.

    The score is the posterior probability multiplied by the fraction of the text's letters and word
    endings in the model's alphabet, so texts in scripts unseen in training score low.

    Null texts and texts without letters get ``und`` and a score of zero, as do all texts if the
    model has no languages. Ties go to the language that sorts first.
    """
    prediction = _predict_language(documents.sparkSession, model, text_column)
    return with_struct_fields(documents, prediction, ["lang_pred", "score"])


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows whose :func:`identify_language` score is at least ``min_score``.

    A model with no languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col(text_column).rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, model, text_column)
    return documents.filter(prediction.score >= min_score)
