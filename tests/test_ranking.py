"""Test the distributed ranking operators against standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, rank

from tests.compare import collect_sorted_rows
from tillscope.operators.ranking import rank_counts, top_with_ties, with_preceding_total


@pytest.fixture
def table(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(0, 3000, 1, 5).selectExpr(
        "id",
        "nullif(least(id % 7, 3), 0) AS period",
        "nullif(pmod(hash(id), 90), 0) AS value",
    )


def reference_rank(df):
    rank_window = Window.partitionBy("period").orderBy(desc_nulls_last("value"))
    return df.withColumn("rank", rank().over(rank_window))


@pytest.mark.parametrize("k", [1, 25, 2000])
def test_top_with_ties(table, k):
    expected = reference_rank(table).filter(col("rank") <= k)
    assert collect_sorted_rows(
        top_with_ties(table, "period", "value", k)
    ) == collect_sorted_rows(expected)


def test_rank_counts(table):
    assert collect_sorted_rows(
        rank_counts(table, "period", "value")
    ) == collect_sorted_rows(reference_rank(table))


def test_preceding_total_spans_partitions(table):
    order_by = [desc("value"), "id"]
    running_total = F.sum("id").over(Window.partitionBy("period").orderBy(*order_by))
    expected = table.withColumn("preceding", running_total - col("id"))
    assert collect_sorted_rows(
        with_preceding_total(table, "period", order_by, col("id"))
    ) == collect_sorted_rows(expected)
