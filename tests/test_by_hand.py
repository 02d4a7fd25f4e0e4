"""Edge-case tests for each analysis, using small logs and hand-computed expected results.

Times are seconds since the start of 2020, and the price defaults to 10.
"""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import collect_as_dict, collect_sorted_rows
from tests.logs import START, event
from tillscope.functions.time import DAY, HOUR
from tillscope.queries.index import get_all_queries

FEBRUARY = 31 * DAY
MARCH = 60 * DAY
APRIL = 91 * DAY


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def at(seconds):
    return START + timedelta(seconds=seconds)


def purchase_event(time=0, **overrides):
    return event(time, "purchase", **overrides)


@pytest.fixture
def result(spark, tables_of):
    return lambda query_name, rows: get_all_queries()[query_name](
        spark, tables_of(rows)
    )


@pytest.fixture
def run(result):
    return lambda query_name, rows: collect_sorted_rows(result(query_name, rows))


def test_visit_splits_only_when_gap_exceeds_1800_seconds(run):
    rows = [
        event(5),
        purchase_event(1805, product=2),
        event(1806, product=1),
        event(3607, product=None),
    ]
    rows += [event(2700, kind=None), event(0, user=None)]
    assert run("user_visits", rows) == [
        (1, at(5), at(1806), 3, 2, 1, 10.0),
        (1, at(3607), at(3607), 1, 0, 0, None),
    ]


def test_funnel_stages_count_only_in_order(run):
    steps = {
        1: [(0, "view"), (0, "cart"), (0, "purchase")],
        2: [(0, "cart"), (1, "view"), (2, "purchase")],
        3: [(0, "view"), (1, "purchase"), (2, "cart")],
        4: [(0, "purchase"), (1, "view")],
        5: [(0, "cart"), (1, "purchase")],
        6: [(DAY, "view"), (DAY, "view")],
    }
    rows = [
        event(*step, product=product) for product in steps for step in steps[product]
    ]
    assert run("conversion_funnel", rows) == [
        (day(0), 4, 2, 1, 2, 0.5, 0.5),
        (day(1), 1, 0, 0, 0, 0.0, None),
    ]


def test_cart_abandonment_window_is_exactly_24_hours(run):
    rows = [event(100, "cart", product=product) for product in (1, 1, 2, 3, 4)]
    rows += [
        purchase_event(100 + DAY, product=1),
        event(101, "remove_from_cart", product=1),
    ]
    rows += [
        purchase_event(101 + DAY, product=2),
        purchase_event(99, product=2),
        purchase_event(100, product=2, user=2),
    ]
    rows += [
        event(100 + DAY, "remove_from_cart", product=3),
        purchase_event(100, product=4),
    ]
    assert run("abandoned_carts", rows) == [
        (1, 2, 2, 0, 0, None),
        (2, 1, 0, 0, 1, 10.0),
        (3, 1, 0, 1, 0, None),
        (4, 1, 1, 0, 0, None),
    ]


def test_cohort_retention_uses_calendar_months_and_omits_empty_months(run):
    rows = [
        purchase_event(-1),
        purchase_event(0),
        purchase_event(0),
        purchase_event(-DAY, user=2),
        purchase_event(MARCH, user=2, price=None),
    ]
    rows += [purchase_event(5, user=3), event(-DAY, user=3)]
    assert run("cohort_retention", rows) == [
        ("2019-12", 0, 2, 2, 1.0, 20.0),
        ("2019-12", 1, 2, 1, 0.5, 20.0),
        ("2019-12", 3, 2, 1, 0.5, None),
        ("2020-01", 0, 1, 1, 1.0, 10.0),
    ]


def test_tied_buyers_get_equal_rfm_scores(run):
    rows = [
        purchase_event(0, user=1, price=None),
        purchase_event(DAY, user=2),
        purchase_event(DAY, user=3),
    ]
    rows += [
        purchase_event(0, user=4),
        purchase_event(3 * DAY, user=4),
        purchase_event(3 * DAY, user=5, price=99.0),
    ]
    assert run("buyer_rfm_scores", rows) == [
        (1, 3, 1, 0.0, 1, 1, 1),
        (2, 2, 1, 10.0, 2, 1, 2),
        (3, 2, 1, 10.0, 2, 1, 2),
        (4, 0, 2, 20.0, 4, 5, 4),
        (5, 0, 1, 99.0, 4, 1, 5),
    ]


def test_reverted_price_starts_new_period(run):
    rows = [
        event(0),
        purchase_event(0, price=12.0),
        event(5 * DAY),
        event(6 * DAY, price=0.0),
    ]
    rows += [event(7 * DAY, price=7.996), event(9 * DAY), purchase_event(9 * DAY)]
    assert run("price_history", rows) == [
        (1, day(0), day(7), 10.0, 1),
        (1, day(7), day(9), 8.0, 0),
        (1, day(9), None, 10.0, 1),
    ]


def test_rank_movers_includes_all_ties_at_rank_50(result):
    january_products = [*range(49), *range(49), 100, 101]
    february_products = [*range(49), *range(49), 100, 100, 200, 200, 101]
    rows = [purchase_event(0, product=n) for n in january_products] + [
        purchase_event(FEBRUARY, product=n) for n in february_products
    ]
    movers_df = result("rank_movers", [*rows, purchase_event(APRIL)])
    assert collect_as_dict(
        movers_df, "product_id", "month", "rank", "previous_rank", "movement"
    ) == {
        **dict.fromkeys(range(49), ("2020-02", 1, 1, "stayed")),
        100: ("2020-02", 1, 50, "stayed"),
        101: ("2020-02", 52, 50, "left"),
        200: ("2020-02", 1, None, "entered"),
    }


def test_scorecard_lags_exactly_7_days_and_resets_running_total_monthly(run):
    rows = [
        purchase_event(24 * DAY),
        event(24 * DAY, user=2),
        event(25 * DAY, user=None),
    ]
    rows += [
        purchase_event(FEBRUARY, price=25.0),
        purchase_event(FEBRUARY + DAY, user=None),
    ]
    assert run("daily_scorecard", rows) == [
        (day(24), 2, 1, 10.0, 10.0, 0.5, None),
        (day(25), 0, 0, None, 10.0, None, None),
        (day(31), 1, 1, 25.0, 25.0, 1.0, 2.5),
        (day(32), 0, 0, 10.0, 35.0, None, None),
    ]


def test_anomaly_detection_requires_7_days_of_history(run):
    daily_views = [4, 4, 4, 4, 4, 4, 8, 8, 7, 0, 3, 2]
    rows = [
        event(offset * DAY)
        for offset, count in enumerate(daily_views)
        for _ in range(count)
    ]
    anomalies = [
        (day(7), 8, 4.0, "surge"),
        (day(9), 0, 4.0, "drop"),
        (day(11), 2, 4.0, "drop"),
    ]
    expected = [
        (metric, *row) for metric in ("num_events", "num_views") for row in anomalies
    ]
    assert run("daily_anomalies", rows) == expected


def test_rolling_windows_span_7_and_30_days(run):
    visits = [(0, 1), (6, 2), (7, 2), (29, 3), (30, 3), (30, 3)]
    assert run(
        "rolling_active_users", [event(n * DAY, None, user) for n, user in visits]
    ) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 1, 2, 0),
        (day(29), 1, 1, 3, 1),
        (day(30), 1, 1, 2, 0),
    ]


def test_reports_bot_signals_for_daily_most_active_users(run):
    rows = [
        event(0),
        event(60),
        purchase_event(2 * HOUR),
        event(5, user=2),
        event(DAY),
        event(DAY, user=2),
    ]
    rows += [event(2 * DAY, user=3)] * 2
    assert run("leader_bot_check", rows) == [
        (day(0), 1, 3, 3 / 1440, 2, 7140, 2, 1),
        (day(1), 1, 1, 1 / 1440, 1, None, 2, 1),
        (day(1), 2, 1, 1 / 1440, 1, None, 2, 0),
        (day(2), 3, 2, 2 / 1440, 1, 0, 1, 0),
    ]


def test_bot_threshold_is_30_events_per_clock_minute(run):
    rows = [event(second) for second in range(30)] + [purchase_event(DAY)]
    rows += [event(second, user=2) for second in range(31, 61)] + [
        purchase_event(0, user=None)
    ] * 30
    assert run("activity_without_bots", rows) == [
        (day(0), 30, 0, 0, 30, 60, 30, 1),
        (day(1), 0, 0, 0, 0, 0, 1, 1),
    ]


def test_duplicate_key_excludes_log_file_and_includes_price(run):
    rows = [
        purchase_event(),
        purchase_event(),
        purchase_event(log_file="later.csv"),
        purchase_event(price=10.001),
        event("never"),
    ]
    assert run("duplicate_audit", rows) == [
        ("2020-01", 4, 2, 3, 40.0, 20.0),
        (None, 1, 1, 1, None, None),
    ]


def test_category_rollup_counts_purchase_once_per_level(run):
    rows = [
        purchase_event(category_code="a.b"),
        purchase_event(category_code="a.", user=2),
        purchase_event(price=None),
    ]
    assert [row[1:] for row in run("category_turnover_rollup", rows)] == [
        (0, None, 3, 2, 20.0),
        (1, "a", 2, 2, 20.0),
        (2, "a.", 1, 1, 10.0),
        (2, "a.b", 1, 1, 10.0),
    ]


def test_brand_backfill_uses_mode_and_breaks_ties_by_sort_order(run):
    rows = [
        event(brand="b"),
        event(brand="B"),
        purchase_event(),
        purchase_event(product=2),
    ]
    rows += [
        purchase_event(product=3, brand="b"),
        purchase_event(product=3),
        purchase_event(product=None, brand="c"),
    ]
    assert run("popular_brands_backfilled", rows) == [("B", 1, 1), ("b", 2, 1)]


def test_top_customers_sums_spending_across_linked_accounts(run):
    rows = [
        event(user=1, session="a"),
        purchase_event(user=2, session="a"),
        event(user=2, session="b"),
    ]
    rows += [
        purchase_event(user=3, session="b"),
        purchase_event(user=4, session=None, price=15.0),
        purchase_event(user=None),
    ]
    assert run("top_customers", rows) == [(1, 3, 20.0), (4, 1, 15.0)]


def test_bridge_effects_sum_to_turnover_change(run):
    rows = [
        purchase_event(0, price=9.0),
        purchase_event(0, price=11.0),
        purchase_event(0, product=2, price=4.0),
        purchase_event(price=None),
    ]
    rows += [
        *[purchase_event(FEBRUARY, price=8.0)] * 3,
        purchase_event(FEBRUARY, product=None, price=7.0),
        purchase_event(APRIL),
    ]
    assert run("turnover_bridge", rows) == [
        ("2020-02", 24.0, 31.0, 10.0, -6.0, 7.0, -4.0)
    ]


def test_brand_switching_breaks_timestamp_ties_by_code_point_and_ignores_time_gaps(run):
    history = [(0, "b"), (0, "a"), (0, "a"), (5, None), (datetime(2021, 1, 1), "a")]
    rows = [
        purchase_event(time, brand=brand, category_code="c") for time, brand in history
    ]
    rows += [
        purchase_event(time, user=2, brand="a", category_code="c") for time in range(4)
    ]
    rows += [purchase_event(9, brand="z", category_code="other")]
    assert run("brand_switching", rows) == [
        ("c", "a", "a", 3, 1, 0.75),
        ("c", "a", "b", 1, 1, 0.25),
        ("c", "b", "a", 1, 1, 1.0),
    ]
