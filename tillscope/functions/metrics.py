"""Aggregate expressions for the five activity metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillscope.schema import EVENT_TYPES, METRICS, TYPE_METRICS


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type is in ``event_types`` (case- and whitespace-sensitive)."""
    return col("event_type").isin(*event_types)


def count_type(event_type: str) -> Column:
    """Count events of one type, aliased to the corresponding metric name."""
    return count_if(is_event_type(event_type)).alias(
        TYPE_METRICS[EVENT_TYPES.index(event_type)]
    )


def metric_counts() -> list[Column]:
    """Return the five metric aggregates. ``num_events`` includes unknown types but not nulls."""
    return [*map(count_type, EVENT_TYPES), count("event_type").alias("num_events")]


def sum_columns(columns: Sequence[str] = METRICS) -> list[Column]:
    """Sum each column, preserving its name, to roll counts up to a coarser grain."""
    return [F.sum(name).alias(name) for name in columns]
