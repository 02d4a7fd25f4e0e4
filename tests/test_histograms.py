"""Tests for histogram binning of counts and amounts."""

from decimal import Decimal

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tillscope.operators.histograms import bin_amounts, bin_counts, with_bin_midpoints


def create_turnover_df(spark, *values):
    rows = [(None if value is None else Decimal(value),) for value in values]
    return spark.createDataFrame(rows, "turnover decimal(28,2)")


@pytest.mark.parametrize(
    "largest, width, bins",
    [
        (0, 1, 1),
        (1, 1, 1),
        (19, 1, 19),
        (39, 1, 39),
        (40, 2, 20),
        (41, 2, 21),
        (419, 20, 21),
    ],
)
def test_count_bins_have_integer_width(spark, largest, width, bins):
    edges = [i * width for i in range(bins)] + [max(largest, 1)]
    counts, _ = np.histogram(range(largest + 1), edges)
    histogram = bin_counts(spark.range(largest + 1), ["id"])
    assert collect_sorted_rows(histogram, "lo", "hi", "num_days") == list(
        zip(edges, edges[1:], counts)
    )


def test_amount_on_bin_edge_falls_into_upper_bin(spark):
    edge_amounts = [Decimal("-0.30") + Decimal("0.07") * step for step in range(21)]
    histogram = bin_amounts(create_turnover_df(spark, *edge_amounts))
    assert [days for _, days in collect_sorted_rows(histogram, "bin", "num_days")] == [
        1
    ] * 19 + [2]


def test_bin_edges_support_sub_cent_precision(spark):
    histogram = with_bin_midpoints(
        bin_amounts(create_turnover_df(spark, "0", "0.01"), bins=2)
    )
    assert collect_sorted_rows(histogram, "lo", "mid", "hi") == [
        (0, 0.0025, 0.005),
        (0.005, 0.0075, 0.01),
    ]


def test_equal_amounts_share_one_bin_and_nulls_are_skipped(spark):
    assert collect_sorted_rows(
        bin_amounts(create_turnover_df(spark, "5", "5", None))
    ) == [("turnover", 0, 5, 5, 2)]
    assert collect_sorted_rows(bin_amounts(create_turnover_df(spark, None))) == []
