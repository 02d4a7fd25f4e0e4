"""Tests against a synthetic 17-line log with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_as_dict, collect_sorted_rows
from tillscope.operators import activity, findings, histograms, popularity, revenue
from tillscope.operators.prepare import prepare_events
from tillscope.schema import METRICS
from tillscope.sources.event_csv import read_event_csv
from tillscope.sources.text_logs import list_logs

HEADER = "event_time,event_type,product_id,category_code,brand,price,user_id"
OCTOBER = """
2019-10-01 00:00:00 UTC,view,101,electronics.phone,acme,100.10,1
2019-10-01 08:00:00 UTC,cart,101,electronics.phone,acme,100.10,1
2019-10-01 08:05:00 UTC,purchase,101,electronics.phone,acme,100.10,1
2019-10-01 09:00:00 UTC,view,102,home.lamp,,0.10,2
2019-10-01 23:59:59 UTC,purchase,101,electronics.phone,acme,100.10,2
2019-10-31 10:00:00 UTC,purchase,102,home.lamp,,0.10,2
2019-10-31 11:00:00 UTC,purchase,103,,bolt,0.20,2
2019-10-31 23:59:59 UTC,purchase,104,home.lamp,bolt,0.30,3
"""
NOVEMBER = """
2019-11-01 00:00:00 UTC,view,103,,bolt,0.20,3
2019-11-01 01:00:00 UTC,remove_from_cart,103,,bolt,0.20,3
2019-11-01 02:00:00 UTC,wishlist,101,electronics.phone,acme,100.10,1
2019-11-01 03:00:00 UTC,,101,electronics.phone,acme,100.10,4
2019-11-02 12:00:00 UTC,purchase,101,electronics.phone,acme,90.00,3
2019-11-02 13:00:00 UTC,purchase,,toys.kite,zephyr,15.00,1
2019-11-02 14:00:00 UTC,purchase,105,home.lamp,bolt,,4
2019-11-02 15:00:00 UTC,view,105,home.lamp,bolt,40.00,
not-a-time,view,101,electronics.phone,acme,100.10,1
"""
OCT_1 = date(2019, 10, 1)
OCT_31 = date(2019, 10, 31)
NOV_1 = date(2019, 11, 1)
NOV_2 = date(2019, 11, 2)


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("logs")
    (folder / "2019-Oct.csv").write_text(HEADER + OCTOBER)
    (folder / "2019-Nov.csv").write_text(HEADER + NOVEMBER)
    return prepare_events(read_event_csv(spark, list_logs(spark, str(folder))))


def day_counts(histogram):
    counts = {}
    for metric, _, num_days in collect_sorted_rows(
        histogram, "metric", "bin", "num_days"
    ):
        counts.setdefault(metric, []).append(num_days)
    return counts


def test_activity_counts_unknown_event_types_but_not_nulls(events):
    assert collect_as_dict(activity.events_by_day(events), "date", *METRICS) == {
        OCT_1: (2, 1, 0, 2, 5),
        OCT_31: (0, 0, 0, 3, 3),
        NOV_1: (1, 0, 1, 0, 3),
        NOV_2: (1, 0, 0, 3, 4),
        None: (1, 0, 0, 0, 1),
    }
    assert collect_as_dict(activity.events_by_month(events), "month", *METRICS) == {
        "2019-10": (2, 1, 0, 5, 8),
        "2019-11": (2, 0, 1, 3, 7),
        None: (1, 0, 0, 0, 1),
    }
    assert collect_sorted_rows(activity.events_total(events)) == [(5, 1, 1, 8, 16)]


def test_top_users_include_ties_at_zero_unless_drop_zero_is_set(events):
    assert activity.top_users_by_day(events).count() == 46
    assert activity.top_users_by_day(events, drop_zero=True).count() == 21
    assert activity.top_users_by_month(events).count() == 24


def test_most_active_users_breaks_ties_by_id(events):
    top_two = activity.most_active_users(events, ["num_events"], k=2)
    assert collect_as_dict(top_two, "user_id", "value") == {1: 6, 2: 4}


def test_turnover_omits_days_without_purchases(events):
    assert collect_as_dict(revenue.turnover_by_day(events), "date", "turnover") == {
        OCT_1: Decimal("200.20"),
        OCT_31: Decimal("0.60"),
        NOV_2: Decimal("105.00"),
    }
    assert collect_sorted_rows(revenue.turnover_total(events)) == [(Decimal("305.80"),)]


def test_top_spender_ties_use_exact_decimal_sums(events):
    top_spenders = collect_sorted_rows(
        revenue.top_spenders_by_day(events), "date", "user_id"
    )
    assert top_spenders == [
        (OCT_1, 1),
        (OCT_1, 2),
        (OCT_31, 2),
        (OCT_31, 3),
        (NOV_2, 3),
    ]


def test_null_spending_ranks_last(events):
    assert collect_sorted_rows(revenue.top_spenders(events, k=3), "user_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert (
        collect_as_dict(revenue.top_spenders(events), "user_id", "spending")[4] is None
    )


def test_histograms(events):
    assert day_counts(histograms.build_daily_histograms(events)) == {
        "num_views": [1, 4],
        "num_carts": [5],
        "num_remove_from_carts": [5],
        "num_purchases": [2, 0, 3],
        "num_events": [0, 1, 0, 2, 2],
        "turnover": [int(bin_index in (0, 10, 19)) for bin_index in range(20)],
    }


def test_null_counts_cover_all_events(events):
    counts = collect_as_dict(
        popularity.null_counts(events), "column_name", "null_count"
    )
    assert counts == {"product_id": 1, "brand": 2, "category_code": 3}


def test_monthly_ties_share_rank_and_leave_gaps(events):
    november_df = popularity.popular_brands_by_month(events).filter("month = '2019-11'")
    ranks = collect_as_dict(november_df, "brand", "purchase_count", "rank")
    assert ranks == {"acme": (1, 1), "bolt": (1, 1), "zephyr": (0, 3)}
    assert (
        popularity.popular_products_by_month(events, k=2)
        .filter("month = '2019-10'")
        .count()
        == 4
    )


def test_event_shares_exclude_unknown_types(events):
    shares = collect_as_dict(
        findings.compute_event_share(activity.events_total(events)), "metric", "share"
    )
    assert [shares[metric] * 15 for metric in METRICS[:4]] == pytest.approx(
        [5, 1, 1, 8]
    )


def test_findings_from_daily_top_users(events):
    top_users = activity.top_users_by_day(events, ["num_events"])
    periods_led = collect_as_dict(
        findings.count_periods_led(top_users), "user_id", "periods_led"
    )
    assert periods_led == {1: 3, 3: 2, 2: 1, 4: 1}
    assert collect_sorted_rows(
        findings.get_max_rows(top_users, "value"), "user_id", "date"
    ) == [(1, OCT_1)]
    matching_df = findings.get_rows_matching_user_max(top_users, 2, "value")
    assert collect_sorted_rows(matching_df, "user_id", "date") == [
        (2, OCT_31),
        (3, NOV_1),
    ]
    assert collect_sorted_rows(
        findings.get_periods_led_by_user(top_users, 1), "date"
    ) == [(OCT_1,), (NOV_2,), (None,)]


def test_findings_from_monthly_rankings(events):
    ranked_products = popularity.popular_products_by_month(events)
    pivot_df = findings.pivot_rankings(ranked_products)
    assert pivot_df.columns == ["position", "m_2019_10", "m_2019_11"]
    assert collect_sorted_rows(pivot_df) == [
        (1, 101, 101),
        (2, 102, 105),
        (3, 103, None),
        (4, 104, None),
    ]
    assert collect_sorted_rows(findings.always_ranked(ranked_products)) == [(101,)]
    assert (
        collect_sorted_rows(
            findings.always_ranked(ranked_products, months=["2019-10", "2019-12"])
        )
        == []
    )
    ranked_brands = popularity.popular_brands_by_month(events)
    assert collect_sorted_rows(findings.always_ranked(ranked_brands, "brand")) == [
        ("acme",),
        ("bolt",),
    ]
