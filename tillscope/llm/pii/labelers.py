"""Extract candidate spans and compute labeler votes: 1 (positive), -1 (negative) or 0 (abstain)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillscope.llm.columns import evaluate_once
from tillscope.llm.pii.kinds import KINDS, PiiKind, one_of

LABELERS = ("validity", "layout", "border", "gazetteer", "context")
CONTEXT_CHARACTERS = 40
CUMSUM_BLOCK_SIZE = 128

# Keywords before a number, and units after it, that indicate it is not PII.
NON_PII_CUES = one_of("""
build chapter code doi invoice isbn item model order part ref release section serial sku
timestamp tracking v version
""")
UNITS = one_of("bytes cm eur gb kb kg km mb mm ms px usd")


def _cumulative_sums(array: Column) -> Column:
    """Compute an array's cumulative sums, using block sums to stay efficient on long arrays."""

    def sum_range(values: Column, first: Column, last: Column) -> Column:
        indices = sequence(first, last)
        total = aggregate(indices, lit(0), lambda acc, i: acc + values[i])
        return when(first <= last, total).otherwise(0)

    last = size(array) - 1
    starts = sequence(lit(0), last, lit(CUMSUM_BLOCK_SIZE))
    blocks = transform(
        starts, lambda i: sum_range(array, i, least(i + CUMSUM_BLOCK_SIZE - 1, last))
    )

    def prefix_sum(block_sums: Column, index: Column) -> Column:
        full_blocks_sum = sum_range(
            block_sums, lit(0), (index / CUMSUM_BLOCK_SIZE).cast("int") - 1
        )
        return full_blocks_sum + sum_range(
            array, index - index % CUMSUM_BLOCK_SIZE, index
        )

    return evaluate_once(
        blocks, lambda sums: transform(array, lambda _, i: prefix_sum(sums, i))
    )


def _evidence(kind: PiiKind, value: Column, before: Column) -> Column:
    """Evaluate a kind's validator, patterns and cue words for a candidate."""
    return struct(
        kind.is_valid(value).alias("is_valid"),
        value.rlike(kind.layout).alias("has_layout"),
        value.rlike(kind.listed).alias("is_listed"),
        value.rlike(kind.placeholder).alias("is_placeholder"),
        before.rlike(rf"(?iU)\b{one_of(kind.cues)}\b").alias("has_cue"),
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _labeler_votes(
    kind_index: Column, value: Column, before: Column, after: Column
) -> Column:
    """Return the votes for a candidate of the given kind, in ``LABELERS`` order."""
    is_inside_token = before.rlike(r"[\p{L}\d_][./#-]?\z") | after.rlike(
        r"^[./-]?[\p{L}\d_]"
    )
    has_non_pii_cue = before.rlike(
        rf"(?iU)\b{NON_PII_CUES}(?: id| no| number)?\W{{0,3}}\z"
    )
    by_kind = (
        when(kind_index == i, _evidence(kind, value, before))
        for i, kind in enumerate(KINDS)
    )
    return evaluate_once(
        coalesce(*by_kind),
        lambda evidence: F.array(
            _vote(evidence.is_valid, ~evidence.is_valid),
            evidence.has_layout.cast("int"),
            -is_inside_token.cast("int"),
            _vote(evidence.is_listed, evidence.is_placeholder),
            _vote(
                evidence.has_cue, has_non_pii_cue | after.rlike(rf"(?iU)^ ?{UNITS}\b")
            ),
        ),
    )


def _matches(text: Column, kind_index: int) -> Column:
    """Return a ``kind``'s matched ``values`` and surrounding ``gaps``, or null if none match."""
    pattern = KINDS[kind_index].pattern
    kind = lit(kind_index).alias("kind")
    gaps = split(text, pattern).alias("gaps")
    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0, struct(kind, values.alias("values"), gaps)
        ),
    )


def _locate_matches(matches: Column) -> Column:
    """Convert matches to candidates, deriving their offsets from the match and gap lengths."""
    values = matches["values"]
    gaps = matches.gaps
    context_size = lit(CONTEXT_CHARACTERS)

    def build_candidate(end: Column, index: Column) -> Column:
        before = right(gaps[index], context_size)
        after = left(gaps[index + 1], context_size)
        return struct(
            (end - length(values[index])).alias("start"),
            matches.kind.alias("kind"),
            end.alias("end"),
            _labeler_votes(matches.kind, values[index], before, after).alias("votes"),
        )

    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return transform(evaluate_once(segment_lengths, _cumulative_sums), build_candidate)


def find_candidates(text: Column) -> Column:
    """Return all candidates in a text as ``start``, ``kind`` index, ``end`` and ``votes`` structs.

    Each kind contributes its leftmost non-overlapping matches. Null text has no candidates.
    """
    by_prefilter = {}
    for kind_index, kind in enumerate(KINDS):
        by_prefilter.setdefault(kind.needs, []).append(_matches(text, kind_index))
    searches = (
        when(text.rlike(prefilter), F.array(*exprs))
        for prefilter, exprs in by_prefilter.items()
    )
    matches = array_compact(flatten(array_compact(F.array(*searches))))
    return flatten(transform(matches, _locate_matches))
