"""Train the span classifier on a corpus and annotate its PII spans."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillscope.llm.columns import evaluate_once
from tillscope.llm.pii.kinds import KINDS, RULE_KINDS
from tillscope.llm.pii.label_model import SpanClassifier, fit_classifier
from tillscope.llm.pii.labelers import LABELERS, find_candidates


def train_span_classifier(
    documents: DataFrame, text_column: str = "text"
) -> SpanClassifier:
    """Train a classifier on the labeler votes for all candidates in the documents.

    Spark aggregates the votes into pattern counts, with at most ``3 ** len(LABELERS)`` patterns
    per kind. If there are no candidates, all labelers get equal weight.
    """
    candidates = documents.select(inline(find_candidates(col(text_column))))
    pattern_counts = sorted(candidates.groupBy("kind", "votes").count().collect())
    return fit_classifier(
        np.eye(len(KINDS))[[kind for kind, _, _ in pattern_counts]],
        np.array([votes for _, votes, _ in pattern_counts]).reshape(-1, len(LABELERS)),
        np.array([count for _, _, count in pattern_counts], float),
    )


def _log_odds(candidate: Column, classifier: SpanClassifier) -> Column:
    total = lit(classifier.kind_offsets.tolist())[candidate.kind]
    for labeler_index, weights in enumerate(classifier.vote_weights.tolist()):
        total += lit(weights)[candidate.votes[labeler_index] + 1]
    return total


def _is_rule_match(candidate: Column) -> Column:
    is_valid = candidate.votes[LABELERS.index("validity")] > 0
    return lit([kind.by_rule for kind in KINDS])[candidate.kind] & is_valid


def _to_span(candidate: Column) -> Column:
    name = lit([kind.name for kind in KINDS])[candidate.kind]
    is_inferred = name.isin(*RULE_KINDS) & ~_is_rule_match(candidate)
    return struct(
        when(is_inferred, concat(lit("likely_"), name)).otherwise(name).alias("kind"),
        candidate.start.alias("start"),
        candidate.end.alias("end"),
        _is_rule_match(candidate).alias("by_rule"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop classifier-predicted spans that are contained in the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        return span.by_rule | (index == 0) | (span.end > get(spans, index - 1).end)

    return F.filter(spans, should_keep)


def find_personal_data(
    documents: DataFrame,
    text_column: str = "text",
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.6,
) -> DataFrame:
    """Add ``spans``, the PII in each full text, sorted by start offset and then ``KINDS`` order.

    Valid email addresses, IPv4 addresses, card numbers and international phone numbers are always
    included. Any other candidate needs a classifier score of at least ``min_probability``; if it is
    one of those four kinds, it is labeled ``likely_email`` and so on. By default, the classifier is
    trained on the input documents, including duplicate rows. Null or empty text has no spans.
    Applying the classifier requires no shuffle.
    """
    classifier = classifier or train_span_classifier(documents, text_column)
    min_log_odds = math.log(min_probability / (1 - min_probability))
    accepted = F.filter(
        find_candidates(col(text_column)),
        lambda candidate: _is_rule_match(candidate)
        | (_log_odds(candidate, classifier) >= min_log_odds),
    )
    spans = transform(sort_array(accepted), _to_span)
    return documents.withColumn("spans", evaluate_once(spans, _drop_nested_spans))
