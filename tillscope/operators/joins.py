"""Null-safe join and upsert helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.columns import unique_column_name


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` on shared key columns using null-safe equality.

    The result has the columns of ``left`` in order, followed by the non-key columns of ``right``.

    ``left`` may have skewed keys. Adaptive query execution (AQE) splits a skewed partition only
    when both sides come directly from a shuffle, which is not the case in a plain join to a freshly
    aggregated DataFrame. Null-safe keys force a new shuffle, so this join can always be split.
    """
    aliases = {key: unique_column_name(left, f"_lookup_{key}") for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` applied: replace rows with matching keys, add the rest."""
    return null_safe_join(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )
