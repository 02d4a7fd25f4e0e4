"""Secret detection using regex rules and statistical randomness tests.

The first pass scores every long token with the tests in ``randomness`` and builds a histogram.
The Benjamini-Hochberg procedure turns it into a threshold per encoding and length band, so the
many short words in a corpus neither inflate false positives nor mask long keys. The second pass
extracts the spans without a shuffle, testing only the tokens that have a threshold.

Trying a regex at every position is slow, so substring searches prefilter the candidate positions.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from tillscope.llm.columns import to_utf8_bytes
from tillscope.llm.randomness import (
    Encoding,
    chance_by_counts,
    text_p_value,
    infer_encoding,
)
from tillscope.llm.spans import SPANS_TYPE
from tillscope.llm.tasks import apply_to_rows


class Rule(NamedTuple):
    """A regex rule that requires at least ``shortest`` characters in capture group ``group``."""

    pattern: re.Pattern
    group: int
    shortest: int


_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGNMENT = rf"""({"|".join(_NAMES)})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = "assign"
# All rules except the assignment rule are matched only within tokens.
RULES = {
    ASSIGN: Rule(
        re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE), group=2, shortest=6
    ),
    "access": Rule(re.compile(r"AKIA[A-Z0-9]+"), group=0, shortest=20),
    "hex": Rule(re.compile(r"[0-9a-f]{24,}"), group=0, shortest=24),
}
RANDOM = "random"

# Below this length, the tests can't distinguish a key from a word or a numeric constant.
SHORTEST_TOKEN = 12
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_IS_TOKEN_CHARACTER = bytes(
    bool(re.match(_TOKEN_CHARACTER, chr(code))) for code in range(256)
)
TOKEN = re.compile(rf"({_TOKEN_CHARACTER}{{{SHORTEST_TOKEN},}})={{0,2}}")
# A key may be a substring of a token, e.g. after a prefix or inside a path.
TOKEN_PART = re.compile(rf"[A-Za-z0-9]{{{SHORTEST_TOKEN},}}")
# The last group of a UUID is long and random enough to be flagged, but is not a key.
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
UUID_LENGTH = 36
CHARACTERS_AT_ONCE = 2**13

# P-values are binned by strength, where p <= 2 ** (-strength / STEPS).
STEPS = 4
MAX_STRENGTH = 64 * STEPS
LEAST_CHANCE = 2 ** (-MAX_STRENGTH / STEPS)

# Minimum strength to flag a secret, keyed by encoding and length band.
Thresholds = Mapping[tuple[str, int], int]
Span = tuple[str, int, int, bool]

RESULTS_TYPE = "array<struct<encoding: string, band: int, strength: int>>"


class _RandomnessTester:
    """Scores token randomness. Each task gets its own copy with an LRU cache of p-values."""

    @cached_property
    def _by_counts(self) -> Callable[..., float]:
        return lru_cache(maxsize=4096)(chance_by_counts)

    def strength(self, token: str, encoding: Encoding) -> int:
        p_value = text_p_value(token, encoding, self._by_counts)
        return int(-STEPS * math.log2(max(p_value, LEAST_CHANCE)))


def _length_band(length: int) -> int:
    return int(2 * math.log2(length))


def _iter_tokens(text: str, shortest: int = SHORTEST_TOKEN) -> Iterator[re.Match]:
    """Yield ``TOKEN`` matches of at least ``shortest`` characters, excluding padding."""
    min_run, end = b"\1" * shortest, 0
    for offset in range(0, len(text), CHARACTERS_AT_ONCE):
        chunk = text[offset : offset + CHARACTERS_AT_ONCE + shortest]
        # The mask has one byte per character, so its offsets match those of the chunk.
        mask = chunk.encode("latin-1", errors="replace").translate(_IS_TOKEN_CHARACTER)
        while (start := mask.find(min_run, max(end - offset, 0))) >= 0:
            token = TOKEN.match(text, offset + start)
            end = token.end()
            yield token


def _iter_candidates(token: re.Match) -> Iterator[tuple[tuple[int, int], str]]:
    """Yield the span and text of a token, then of its alphanumeric parts except UUID suffixes."""
    yield token.span(), token[1]
    if not token[1].isalnum():
        for part in TOKEN_PART.finditer(token.string, *token.span()):
            if not UUID.fullmatch(
                token.string, max(part.end() - UUID_LENGTH, 0), part.end()
            ):
                yield part.span(), part[0]


def _score_candidates(
    text_bytes: bytes, battery: _RandomnessTester
) -> list[tuple[str, int, int]]:
    """Return the encoding, length band and strength of each candidate in the text."""
    # Tokens are ASCII and offsets aren't needed here, so UTF-8 decoding can be skipped.
    return [
        (
            encoding.name,
            _length_band(len(candidate)),
            battery.strength(candidate, encoding),
        )
        for token in _iter_tokens(text_bytes.decode("latin-1"))
        for _, candidate in _iter_candidates(token)
        if (encoding := infer_encoding(candidate))
    ]


def compute_fdr_thresholds(
    documents: DataFrame, text_column: str = "text", false_discovery_rate: float = 0.01
) -> Thresholds:
    """Compute strength thresholds that approximately control the false discovery rate.

    Thresholds are estimated from all tokens in the corpus. There are at most a few hundred: two
    bands per doubling of length for each encoding. Strata with no significant tokens are omitted.
    """
    score_func = partial(_score_candidates, battery=_RandomnessTester())
    scores = apply_to_rows(score_func, RESULTS_TYPE, to_utf8_bytes(text_column))
    stratum_window = Window.partitionBy("encoding", "band")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("strength")))
    thresholds = (
        documents.select(inline(scores))
        .groupBy("encoding", "band", "strength")
        .count()
        .withColumn(
            "allowed",
            false_discovery_rate
            * cumulative_count
            / F.sum("count").over(stratum_window),
        )
        .filter(F.pow(2, -col("strength") / STEPS) <= col("allowed"))
        .groupBy("encoding", "band")
        .agg(F.min("strength"))
    )
    return {
        (encoding, band): min_strength
        for encoding, band, min_strength in thresholds.collect()
    }


def _min_secret_length(thresholds: Thresholds) -> int:
    """Return the minimum token length that has a threshold or can contain a rule match."""
    min_rule_length = min(
        rule.shortest for kind, rule in RULES.items() if kind != ASSIGN
    )
    bands = {band for _, band in thresholds}
    return min(
        (n for n in range(SHORTEST_TOKEN, min_rule_length) if _length_band(n) in bands),
        default=min_rule_length,
    )


def _may_contain_assignment(text_bytes: bytes) -> bool:
    if b":" not in text_bytes and b"=" not in text_bytes:
        return False
    lowered = text_bytes.lower()
    return any(name.encode() in lowered for name in _NAMES)


def _find_rule_spans(kind: str, text: str, start: int, end: int) -> Iterator[Span]:
    rule = RULES[kind]
    for match in rule.pattern.finditer(text, start, end):
        if len(match[rule.group]) >= rule.shortest:
            yield kind, *match.span(), True


def _find_token_spans(
    token: re.Match, thresholds: Thresholds, battery: _RandomnessTester
) -> Iterator[Span]:
    for kind, rule in RULES.items():
        if kind != ASSIGN and len(token[1]) >= rule.shortest:
            yield from _find_rule_spans(kind, token.string, *token.span())
    for span, candidate in _iter_candidates(token):
        if encoding := infer_encoding(candidate):
            min_strength = thresholds.get((encoding.name, _length_band(len(candidate))))
            if (
                min_strength is not None
                and battery.strength(candidate, encoding) >= min_strength
            ):
                yield RANDOM, *span, False


def _find_secret_spans(
    text_bytes: bytes, thresholds: Thresholds, shortest: int, battery: _RandomnessTester
) -> list[Span]:
    may_have_assignment = _may_contain_assignment(text_bytes)
    text = text_bytes.decode(errors="replace")
    spans = (
        list(_find_rule_spans(ASSIGN, text, 0, len(text)))
        if may_have_assignment
        else []
    )
    for token in _iter_tokens(text, shortest):
        spans += _find_token_spans(token, thresholds, battery)
    selected_spans, max_end = [], 0
    for kind, start, end, by_rule in sorted(spans, key=lambda span: span[1]):
        if by_rule or end > max_end:
            selected_spans.append((kind, start, end, by_rule))
            max_end = max(max_end, end)
    return selected_spans


def find_secrets(
    documents: DataFrame,
    text_column: str = "text",
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Add ``spans`` with the secrets in each full text, sorted by start, then by ``RULES`` order.

    Each rule returns its leftmost non-overlapping matches, dropping those that are too short.
    Tokens of 12 or more characters that meet their threshold are then added with kind ``random``,
    unless another span already covers them. Shorter secrets are detected only by the rules. By
    default, thresholds are computed from ``documents``, including duplicate rows. Null or empty
    text has no spans.
    """
    if thresholds is None:
        thresholds = compute_fdr_thresholds(documents, text_column)
    scan_func = partial(
        _find_secret_spans,
        thresholds=dict(thresholds),
        shortest=_min_secret_length(thresholds),
        battery=_RandomnessTester(),
    )
    return documents.withColumn(
        "spans", apply_to_rows(scan_func, SPANS_TYPE, to_utf8_bytes(text_column))
    )
