"""Column helpers for annotated text spans.

A span is a struct of ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive)
and ``by_rule``, which is true if it was detected by a fixed rule rather than a statistical model.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def filter_rule_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span.by_rule)


def count_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
