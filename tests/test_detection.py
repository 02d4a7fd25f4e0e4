"""Tests that injected bots, promotions and logging gaps are detected without false positives."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import expr, second

from tests.compare import (
    collect_as_dict,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.logs import event
from tillscope.functions.time import DAY, HOUR
from tillscope.models.promotions import detect_promotions, estimate_promotion_effect
from tillscope.operators.bots import bot_scores
from tillscope.operators.gaps import detect_logging_gaps
from tillscope.queries.bots import BURST_MINUTES_SQL
from tillscope.queries.trends import LOGGING_GAPS_SQL
from tillscope.sources.tables import load_events


def test_detects_slow_crawlers_with_few_false_positives(spark, shop_tables, events_of):
    rng = random.Random(19)
    # Synthetic bots that stay under 30 events per minute, each triggering a single signal.
    fixed_interval_rows = [
        event(10 * HOUR + 45 * n, user=-1, product=n % 4) for n in range(60)
    ]
    all_day_rows = [
        event(rng.randrange(DAY), user=-2, product=n % 4) for n in range(400)
    ]
    product_scan_rows = [
        event(rng.randrange(2 * HOUR), user=-3, product=n) for n in range(1000)
    ]
    bot_events_df = events_of(fixed_interval_rows + all_day_rows + product_scan_rows)
    scores_df = bot_scores(load_events(spark, shop_tables).unionByName(bot_events_df))
    suspected_bots = collect_as_dict(scores_df.filter("suspected"), "user_id", "reason")

    burst_users = {
        user
        for user, *_ in connect_duckdb(shop_tables).sql(BURST_MINUTES_SQL).fetchall()
    }
    assert [suspected_bots.pop(user) for user in (-1, -2, -3)] == [
        "rhythm",
        "stamina",
        "sweep",
    ]
    assert burst_users <= suspected_bots.keys()
    assert len(suspected_bots) - len(burst_users) <= 0.002 * scores_df.count()


def test_many_bots_do_not_skew_baseline(spark, shop_tables, events_of):
    bot_rows = [event(0, user=-user) for user in range(1, 81) for _ in range(60)]
    scores_df = bot_scores(
        load_events(spark, shop_tables).unionByName(events_of(bot_rows))
    )
    assert scores_df.filter("suspected AND user_id < 0").count() == 80


def test_every_user_gets_a_score(spark, awkward_tables):
    scores = collect_as_dict(
        bot_scores(load_events(spark, awkward_tables)), "user_id", "score"
    )
    users = connect_duckdb(awkward_tables).sql(
        "SELECT user_id FROM shop_events WHERE user_id NOTNULL"
    )
    assert scores.keys() == {user for (user,) in users.fetchall()}
    assert all(0 <= score < 1 for score in scores.values())


def make_shop_events(toy_buyers_by_day):
    """Build 90 days of purchases with 40 toy buyers (80 on Saturdays) and 10 other buyers a day.

    ``toy_buyers_by_day`` overrides the toy buyer count, which also caps the other buyer count.
    """
    rows = []
    for day in range(90):
        num_buyers = toy_buyers_by_day.get(day, 80 if day % 7 == 3 else 40)
        rows += [
            event(day * DAY, "purchase", user, category_code="toys")
            for user in range(num_buyers)
        ]
        rows += [
            event(day * DAY, "purchase", 1000 + user)
            for user in range(min(num_buyers, 10))
        ]
    return rows


def test_postponed_purchases_are_subtracted_from_promotion_uplift(events_of):
    pre_promotion = {40: 30, 41: 20}
    outage = {37: 1}
    promotion = {42: 140, 43: 240}
    events_df = events_of(make_shop_events(pre_promotion | outage | promotion))

    assert collect_sorted_rows(detect_promotions(events_df)) == [
        (date(2020, 2, 12), date(2020, 2, 13), 4.0)
    ]
    measures = ("turnover", "expected_turnover", "postponed_turnover", "extra_turnover")
    assert collect_as_dict(
        estimate_promotion_effect(events_df), "category_code", *measures
    ) == {
        "toys": pytest.approx((3800, 800, 300, 2700)),
        None: pytest.approx((200, 200, 0, 0), abs=1e-9),
    }


def test_weekends_and_reseller_are_not_detected_as_promotions(events_of):
    reseller_rows = [event(50 * DAY, "purchase", user=-1, category_code="toys")] * 2000
    assert (
        collect_sorted_rows(
            estimate_promotion_effect(events_of(make_shop_events({}) + reseller_rows))
        )
        == []
    )


def test_long_promotion_is_detected_as_single_period(events_of):
    promotions_df = detect_promotions(
        events_of(make_shop_events(dict.fromkeys(range(30, 65), 260)))
    )
    assert collect_sorted_rows(promotions_df.drop("buyer_lift")) == [
        (date(2020, 1, 31), date(2020, 3, 5))
    ]


def make_noisy_shop_events(postponed_fraction):
    """Build purchases for about 400 buyers a day, plus 800 more in a promotion on day 45.

    Purchases span 50 categories at a mean price of 50. In the preceding week,
    ``postponed_fraction`` of the buyers postpone their purchase until the promotion.
    """
    rng, rows = random.Random(23), []
    for day in range(90):
        for user in range(round(rng.gauss(400, 20)) + 800 * (day == 45)):
            is_postponed = 38 <= day < 45 and rng.random() < postponed_fraction
            purchase_fields = {
                "price": rng.expovariate(1 / 50),
                "category_code": str(rng.randrange(50)),
            }
            rows.append(
                event(
                    (45 if is_postponed else day) * DAY,
                    "purchase",
                    day * DAY + user,
                    **purchase_fields,
                )
            )
    return rows


@pytest.mark.parametrize("waiting", [0, 0.2])
def test_promotion_effect_is_robust_to_noise_and_outliers(events_of, waiting):
    def estimate_totals(rows):
        effects_by_promotion = estimate_promotion_effect(events_of(rows)).groupBy(
            "promotion_start"
        )
        ((_, postponed, uplift),) = collect_sorted_rows(
            effects_by_promotion.sum("postponed_turnover", "extra_turnover")
        )
        return postponed, uplift

    postponed, uplift = estimate_totals(make_noisy_shop_events(waiting))
    assert postponed == pytest.approx(7 * 400 * 50 * waiting, rel=0.25, abs=1000)
    assert uplift == pytest.approx(800 * 50, rel=0.25)
    outlier = event(52 * DAY, "purchase", price=400_000.0, category_code="7")
    assert estimate_totals([*make_noisy_shop_events(waiting), outlier])[
        1
    ] == pytest.approx(uplift, rel=0.1)


def test_detects_all_three_promotions_in_shop_data(spark, large_shop_tables):
    effects_df = estimate_promotion_effect(load_events(spark, large_shop_tables))
    uplifts = collect_sorted_rows(
        effects_df.groupBy("promotion_start").sum("extra_turnover")
    )
    assert len(uplifts) == 3 and all(uplift > 0 for _, uplift in uplifts)


def test_gap_detection_flags_missing_event_types_but_not_low_traffic(events_of):
    baseline = {"view": 400, "cart": 100, "remove_from_cart": 40, "purchase": 50}
    daily_counts = [baseline | {"remove_from_cart": 0}] * 3 + [baseline] * 10
    daily_counts += [
        {event_type: count // 10 for event_type, count in baseline.items()},
        baseline | {"view": 9, "cart": 0},
    ]
    rows = [
        event(day * DAY, event_type)
        for day, counts in enumerate(daily_counts)
        for event_type, count in counts.items()
        for _ in range(count)
    ]
    assert collect_sorted_rows(
        detect_logging_gaps(events_of(rows)).drop("expected")
    ) == [
        ("num_carts", date(2020, 1, 15), date(2020, 1, 15), 0),
        ("num_remove_from_carts", date(2020, 1, 1), date(2020, 1, 3), 0),
        ("num_views", date(2020, 1, 15), date(2020, 1, 15), 9),
    ]


def test_detects_gaps_in_shop_data_and_ignores_promotions(spark, large_shop_tables):
    gaps_df = detect_logging_gaps(load_events(spark, large_shop_tables))
    assert_matches_sql(gaps_df, LOGGING_GAPS_SQL, large_shop_tables)
    gap_lengths = {
        start: (end - start).days + 1
        for _, start, end, *_ in collect_sorted_rows(gaps_df)
    }
    # October has no cart removals, one day has no purchases, and one lacks most browsing events.
    assert sorted(gap_lengths.values()) == [1, 1, 31]


def test_detects_long_gap_in_rare_event_type_and_ignores_noise(spark, shop_tables):
    events_df = load_events(spark, shop_tables)
    gaps = collect_sorted_rows(
        detect_logging_gaps(events_df.filter("date(event_time) != '2019-10-15'"))
    )
    assert ("num_remove_from_carts", date(2019, 10, 1), date(2019, 10, 31)) in [
        gap[:3] for gap in gaps
    ]
    assert {gap[1] for gap in gaps} <= {
        date(2019, 10, 1),
        date(2020, 1, 21),
        date(2020, 2, 11),
    }


def test_detects_data_loss_during_promotion(spark, large_shop_tables):
    is_promotion_purchase = expr(
        "date(event_time) <=> DATE '2020-03-06' AND event_type <=> 'purchase'"
    )
    is_dropped = is_promotion_purchase & (second("event_time") % 5 > 0)
    gaps = collect_sorted_rows(
        detect_logging_gaps(load_events(spark, large_shop_tables).filter(~is_dropped))
    )
    assert ("num_purchases", date(2020, 3, 6), date(2020, 3, 6)) in [
        gap[:3] for gap in gaps
    ]
