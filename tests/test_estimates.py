"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import connect_duckdb, collect_sorted_rows
from tests.logs import event
from tillscope.operators.estimates import (
    build_daily_user_sketches,
    estimate_active_users,
)
from tillscope.queries import estimates
from tillscope.queries.common import EVENTS_SQL


@pytest.fixture(scope="module")
def crowded_tables(tables_of):
    """Build tables whose user and product cardinality is too high for the sketches to be exact."""
    rng = random.Random(17)
    rows = [
        event(
            rng.randrange(3 * 86400),
            rng.choice(["view", "view", "purchase"]),
            user=rng.getrandbits(62),
            product=rng.choice([int(rng.paretovariate(0.6)), rng.getrandbits(40)]),
            price=rng.randrange(10**6) / 100,
        )
        for _ in range(150_000)
    ]
    return tables_of(rows)


@pytest.fixture(params=["shop_tables", "awkward_tables", "crowded_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_log(tables_dir, sql):
    return (
        connect_duckdb(tables_dir)
        .sql(f"WITH log AS (FROM {EVENTS_SQL} WHERE ts NOTNULL) {sql}")
        .fetchall()
    )


def test_approx_active_users_within_error_bounds(spark, tables):
    exact = query_log(
        tables,
        """
        SELECT CASE WHEN date NOTNULL THEN 'day' WHEN month NOTNULL THEN 'month' ELSE 'total' END,
               coalesce(date::VARCHAR, month, 'all'), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (event_type = 'purchase')
        FROM log WHERE user_id NOTNULL GROUP BY GROUPING SETS (date, month, ()) ORDER BY 1, 2
        """,
    )
    estimated = collect_sorted_rows(estimates.approx_active_users(spark, tables))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_sketches_from_separate_batches_can_be_merged(events_of):
    first_df = build_daily_user_sketches(events_of([event(user=1), event(user=2)]))
    second_df = build_daily_user_sketches(
        events_of([event(user=2, kind="purchase"), event(86400, user=3)])
    )
    assert collect_sorted_rows(
        estimate_active_users(first_df.unionByName(second_df))
    ) == [
        ("day", "2020-01-01", 2, 1),
        ("day", "2020-01-02", 1, 0),
        ("month", "2020-01", 3, 1),
        ("total", "all", 3, 1),
    ]


def test_approx_spending_quantiles_within_error_bounds(spark, tables):
    spending_sql = """
    SELECT month, list(spent ORDER BY spent) FROM (
        SELECT month, sum(paid)::DOUBLE AS spent FROM log
        WHERE user_id NOTNULL AND paid NOTNULL GROUP BY month, user_id
    ) GROUP BY month
    """
    exact = dict(query_log(tables, spending_sql))
    estimated = collect_sorted_rows(estimates.approx_spending_quantiles(spark, tables))
    assert [row[:2] for row in estimated] == [
        (m, p) for m in sorted(exact) for p in (50, 90, 99)
    ]
    for month, percentile, num_buyers, spending in estimated:
        min_rank = bisect_left(exact[month], spending) + 1
        max_rank = bisect_right(exact[month], spending)
        tolerance = 0.001 * num_buyers + 1
        assert num_buyers == len(exact[month]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= num_buyers * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_most_viewed_within_error_bounds(spark, tables):
    views_sql = "SELECT month, product_id FROM log WHERE event_type = 'view' AND product_id NOTNULL"
    exact = Counter(query_log(tables, views_sql))
    monthly_totals = Counter(month for month, _ in exact.elements())
    estimated = collect_sorted_rows(estimates.approx_most_viewed(spark, tables))

    heavy_hitters = {
        key for key, count in exact.items() if count >= 0.005 * monthly_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimated}
    for month, product, estimate, month_views in estimated:
        assert month_views == monthly_totals[month]
        assert exact[month, product] >= 0.004 * month_views
        assert abs(estimate - exact[month, product]) <= 0.001 * month_views
