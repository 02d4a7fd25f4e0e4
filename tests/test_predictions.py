"""Test that models beat simple baselines on holdout data and have no target leakage."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from tests.compare import (
    collect_as_dict,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.logs import event
from tillscope.functions.time import to_seconds
from tillscope.models.cart_conversion import predict_cart_conversion
from tillscope.models.categories import predict_categories
from tillscope.models.forecast import forecast_turnover
from tillscope.models.recommendations import recommend_products
from tillscope.models.returning_users import predict_returning_users
from tillscope.models.segments import PROFILE_FEATURES, segment_buyers
from tillscope.queries import predictions
from tillscope.queries.common import (
    EVENTS_SQL,
    HOLDOUT_START,
    METRIC_COUNTS_SQL,
    PURCHASES_SQL,
)
from tillscope.queries.journeys import JOURNEY_STEPS_SQL
from tillscope.sources.tables import load_events

CARTS_SQL = f"""
WITH steps AS (
    SELECT *, min(ts) FILTER (event_type = 'cart')
                      OVER (PARTITION BY user_session, product_id) AS cart_time
    FROM {JOURNEY_STEPS_SQL} QUALIFY cart_time >= '2020-04-01'
)
SELECT user_session, product_id, cart_time,
       count(*) FILTER (event_type = 'purchase' AND epoch(ts - cart_time) BETWEEN 0 AND 3600) > 0
           AS purchased,
       min(amount::DOUBLE) FILTER (event_type = 'cart' AND ts = cart_time) AS price
FROM steps GROUP BY 1, 2, 3
"""
MARCH_USERS_SQL = f"""
SELECT user_id, bool_or(month = '2020-04') AS returned,
       max(epoch(ts)) FILTER (month = '2020-03') AS last_seen
FROM {EVENTS_SQL} WHERE user_id NOTNULL GROUP BY 1 HAVING last_seen NOTNULL
"""
BUYERS_SQL = f"""
SELECT user_id, {", ".join(PROFILE_FEATURES)} FROM (
    SELECT user_id, {METRIC_COUNTS_SQL}, coalesce(sum(paid), 0)::DOUBLE AS spending
    FROM {EVENTS_SQL} WHERE user_id NOTNULL GROUP BY 1 HAVING num_purchases > 0
)
"""
APRIL_TURNOVER_SQL = f"""
WITH sales AS {PURCHASES_SQL},
grid AS (
    SELECT category_code, DATE '2020-04-01' + unnest(range(30))::INT AS date,
           coalesce(sum(paid) FILTER (ts >= '2020-03-04'), 0)::DOUBLE / 28 AS recent_mean
    FROM sales WHERE ts < '2020-04-01' AND category_code NOTNULL GROUP BY category_code
)
SELECT category_code, date, coalesce(sum(paid), 0)::DOUBLE AS actual, recent_mean
FROM grid LEFT JOIN sales USING (category_code, date) GROUP BY 1, 2, 4
"""
CANDIDATES_SQL = f"""
WITH history AS (
    FROM {PURCHASES_SQL} WHERE ts < '2020-04-01' AND user_id NOTNULL AND product_id NOTNULL
)
SELECT user_id, product_id,
       row_number() OVER (PARTITION BY user_id ORDER BY sales DESC, product_id) AS position
FROM (SELECT DISTINCT user_id FROM history)
CROSS JOIN (SELECT product_id, count(*) AS sales FROM history GROUP BY 1)
ANTI JOIN history USING (user_id, product_id)
"""


def build_mode_sql(column):
    return f"""(
    SELECT product_id, first({column} ORDER BY n DESC, {column}) FILTER ({column} NOTNULL) AS usual
    FROM (SELECT product_id, {column}, count(*) AS n FROM shop_events GROUP BY 1, 2)
    WHERE product_id NOTNULL GROUP BY 1
    )"""


def query_to_pandas(tables_dir, sql):
    return connect_duckdb(tables_dir).sql(sql).df()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture(params=["shop_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(spark, shop_tables):
    return load_events(spark, shop_tables)


def before(events, cutoff):
    return events.where(f"event_time < TIMESTAMP_NTZ '{cutoff}'")


class TestCartConversion:
    def test_scores_every_holdout_cart(self, spark, tables):
        result = predictions.cart_conversion_model(spark, tables)
        expected = f"SELECT * EXCLUDE (price) FROM ({CARTS_SQL})"
        assert_matches_sql(
            result.where("score BETWEEN 0 AND 1").drop("score"), expected, tables
        )

    def test_beats_lowest_price_baseline(self, spark, large_shop_tables):
        scored = predictions.cart_conversion_model(spark, large_shop_tables).toPandas()
        carts = query_to_pandas(large_shop_tables, CARTS_SQL)
        baseline = compute_roc_auc(carts.purchased, -carts.price.fillna(math.inf))
        assert compute_roc_auc(scored.purchased, scored.score) > baseline

    def test_score_ignores_events_after_cart_time(self, events, tmp_path):
        scored = predict_cart_conversion(events, HOLDOUT_START, f"{tmp_path}/all")
        columns = ("cart_time", "user_session", "product_id", "score")
        cart_time, *cart_key, score = collect_sorted_rows(
            scored.where("purchased"), *columns
        )[100]
        history = events.where(f"event_time <= TIMESTAMP_NTZ '{cart_time}'")
        rescored = predict_cart_conversion(history, HOLDOUT_START, f"{tmp_path}/blind")
        assert (
            cart_time,
            *cart_key,
            pytest.approx(score, abs=1e-6),
        ) in collect_sorted_rows(rescored, *columns)

    def test_score_defaults_to_half_without_training_data(self, events_of, tmp_path):
        events = events_of([event(datetime(2020, 4, 2), "cart", user=None, price=None)])
        scored = predict_cart_conversion(events, HOLDOUT_START, f"{tmp_path}/model")
        assert collect_sorted_rows(scored, "purchased", "score") == [(False, 0.5)]


class TestReturningUsers:
    def test_scores_every_user_active_in_march(self, spark, tables):
        result = predictions.returning_user_model(spark, tables)
        expected = f"SELECT user_id, returned FROM ({MARCH_USERS_SQL})"
        assert_matches_sql(
            result.where("score BETWEEN 0 AND 1").drop("score"), expected, tables
        )

    def test_beats_recency_baseline(self, spark, large_shop_tables):
        scored = predictions.returning_user_model(spark, large_shop_tables).toPandas()
        users = query_to_pandas(large_shop_tables, MARCH_USERS_SQL)
        baseline = compute_roc_auc(users.returned, users.last_seen)
        assert compute_roc_auc(scored.returned, scored.score) > baseline

    def test_beats_recency_baseline_with_skewed_timestamps(
        self, spark, data_root, tmp_path
    ):
        events_df = load_events(spark, str(data_root / "sf0.1"))
        hot_timestamp = expr("TIMESTAMP_NTZ '2020-03-15 12:00:00'")
        skewed_time = when(
            pmod(xxhash64(*events_df.columns), lit(3)) == 0, hot_timestamp
        )
        events_df = events_df.withColumn(
            "event_time", skewed_time.otherwise(col("event_time"))
        )
        march_by_user = events_df.where(
            "month(event_time) = 3 AND user_id IS NOT NULL"
        ).groupBy("user_id")
        last_seen = march_by_user.agg(F.max(to_seconds()).alias("last_seen"))
        scored = predict_returning_users(events_df, HOLDOUT_START, f"{tmp_path}/model")
        users = scored.join(last_seen, "user_id", "full").toPandas()
        assert not users.isna().any(axis=None)
        baseline = compute_roc_auc(users.returned, users.last_seen)
        assert compute_roc_auc(users.returned, users.score) > baseline

    def test_scores_ignore_holdout_events(self, events, tmp_path):
        def compute_scores(events_df, model_name):
            scored = predict_returning_users(
                events_df, HOLDOUT_START, f"{tmp_path}/{model_name}"
            )
            return collect_as_dict(scored, "user_id", "score")

        without_holdout = compute_scores(before(events, HOLDOUT_START), "blind")
        assert compute_scores(events, "all") == pytest.approx(without_holdout, abs=1e-6)


class TestRecommendations:
    def test_ranks_top_ten_unpurchased_products_per_buyer(self, spark, tables):
        result = predictions.product_recommendations(spark, tables).toPandas()
        candidates = query_to_pandas(tables, CANDIDATES_SQL)
        assert len(result.merge(candidates, on=["user_id", "product_id"])) == len(
            result
        )
        assert not result.duplicated(["user_id", "product_id"]).any()
        assert np.isfinite(result.score).all()

        ordered = result.sort_values(
            ["user_id", "score", "product_id"], ascending=[1, 0, 1]
        )
        expected = candidates[candidates.position <= 10].sort_values(
            ["user_id", "position"]
        )
        key_columns = ["user_id", "position"]
        assert (
            ordered[key_columns].values.tolist()
            == expected[key_columns].values.tolist()
        )

    def test_beats_best_seller_baseline(self, spark, large_shop_tables):
        holdout_sql = (
            f"SELECT user_id, product_id FROM {PURCHASES_SQL} WHERE ts >= '2020-04-01'"
        )
        holdout_purchases = query_to_pandas(large_shop_tables, holdout_sql)

        def count_users_with_hits(recommended):
            return recommended.merge(
                holdout_purchases, on=["user_id", "product_id"]
            ).user_id.nunique()

        result = predictions.product_recommendations(
            spark, large_shop_tables
        ).toPandas()
        best_sellers = query_to_pandas(
            large_shop_tables, f"{CANDIDATES_SQL} QUALIFY position <= 10"
        )
        assert count_users_with_hits(result) > count_users_with_hits(best_sellers)

    def test_pruned_top_k_matches_full_ranking(self, spark, awkward_tables):
        events = load_events(spark, awkward_tables)
        full_ranking = recommend_products(events, HOLDOUT_START, k=1000)
        assert collect_sorted_rows(
            recommend_products(events, HOLDOUT_START, k=3)
        ) == collect_sorted_rows(full_ranking.where("position <= 3"))

    def test_recommendations_ignore_holdout_events(self, events):
        without_holdout = recommend_products(
            before(events, HOLDOUT_START), HOLDOUT_START
        )
        assert collect_sorted_rows(
            recommend_products(events, HOLDOUT_START)
        ) == collect_sorted_rows(without_holdout)

    def test_buyer_of_almost_all_products_gets_remaining_products(self, events_of):
        rows = [
            event(kind="purchase", user=1, product=product) for product in range(25_000)
        ]
        rows += [
            event(kind="purchase", user=2, product=product)
            for product in (25_000, 25_001)
        ]
        result = recommend_products(events_of(rows), HOLDOUT_START).where("user_id = 1")
        assert collect_sorted_rows(result, "position", "product_id") == [
            (1, 25_000),
            (2, 25_001),
        ]


class TestSegments:
    def test_every_buyer_has_profile_and_segment(self, spark, tables):
        result = predictions.buyer_segments(spark, tables).where(
            "segment BETWEEN 0 AND 4"
        )
        assert_matches_sql(result.drop("segment"), BUYERS_SQL, tables)

    def test_segments_have_lower_inertia_than_spending_quintiles(
        self, spark, large_shop_tables
    ):
        buyers = predictions.buyer_segments(spark, large_shop_tables).toPandas()
        log_features = np.log1p(buyers[list(PROFILE_FEATURES)].clip(lower=0))
        points = log_features / log_features.std()

        def compute_inertia(labels):
            return (
                (points - points.groupby(labels).transform("mean")) ** 2
            ).values.sum()

        centroids = points.groupby(buyers.segment).mean()
        nearest = (
            ((points.values[:, None] - centroids.values) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        quintiles = (buyers.spending.rank(method="first") - 1) * 5 // len(buyers)
        assert (
            list(centroids.index) == [0, 1, 2, 3, 4]
            and centroids.spending.is_monotonic_increasing
        )
        assert (nearest == buyers.segment).mean() >= 0.95
        assert compute_inertia(buyers.segment) < compute_inertia(quintiles)

    @pytest.mark.parametrize("buyers", [1, 20])
    def test_identical_buyers_share_one_segment(self, events_of, buyers):
        events = events_of(
            [event(kind="purchase", user=user) for user in range(buyers)]
        )
        assert collect_sorted_rows(segment_buyers(events), "segment") == [(0,)] * buyers


class TestForecast:
    def test_forecasts_every_known_category_for_every_day(self, spark, tables):
        result = predictions.turnover_forecast(spark, tables)
        finite = result.where(col("forecast").between(0, 1e300)).drop("forecast")
        expected = f"SELECT * EXCLUDE (recent_mean) FROM ({APRIL_TURNOVER_SQL})"
        assert_matches_sql(finite, expected, tables)

    def test_beats_four_week_mean_baseline(self, spark, large_shop_tables):
        result = predictions.turnover_forecast(spark, large_shop_tables).toPandas()
        baseline = query_to_pandas(large_shop_tables, APRIL_TURNOVER_SQL)
        error = (result.forecast - result.actual).abs().sum()
        assert error < (baseline.recent_mean - baseline.actual).abs().sum()

    def test_forecasts_ignore_holdout_events(self, events):
        def compute_forecasts(events_df):
            result = forecast_turnover(events_df, HOLDOUT_START).drop("actual")
            return {
                (category, day): value
                for category, day, value in collect_sorted_rows(result)
            }

        assert compute_forecasts(events) == pytest.approx(
            compute_forecasts(before(events, HOLDOUT_START))
        )

    def test_captures_weekly_seasonality_and_ignores_outlier(self, events_of):
        prices = [30.0 if day % 7 == 3 else 10.0 for day in range(35)]
        prices[22] = 500.0
        rows = [
            event(day * 86400, "purchase", price=price, category_code="toys")
            for day, price in enumerate(prices)
        ]
        result = forecast_turnover(events_of(rows), date(2020, 2, 5), horizon_days=7)
        assert [
            value for _, value in collect_sorted_rows(result, "date", "forecast")
        ] == prices[:7]


class TestCategories:
    def test_predicts_known_category_for_every_product(self, spark, tables):
        result = predictions.category_prediction(spark, tables)
        products = collect_as_dict(
            result, "product_id", "known_category", "predicted_category"
        )
        known = dict(
            connect_duckdb(tables)
            .sql(f"FROM {build_mode_sql('category_code')}")
            .fetchall()
        )
        assert {product: label for product, (label, _) in products.items()} == known
        assert {predicted for _, predicted in products.values()} <= set(
            known.values()
        ) - {None}

    def test_beats_most_frequent_brand_category_baseline(
        self, spark, large_shop_tables
    ):
        baseline_sql = f"""
        WITH products AS (
            SELECT product_id, c.usual AS category, b.usual AS brand
            FROM {build_mode_sql("category_code")} c JOIN {build_mode_sql("brand")} b USING (product_id)
            WHERE category NOTNULL
        )
        SELECT own.category = other.category AS hit
        FROM products own JOIN products other USING (brand) WHERE own.product_id <> other.product_id
        GROUP BY own.product_id, own.category, other.category
        QUALIFY 1 = row_number()
            OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.category)
        """
        result = predictions.category_prediction(spark, large_shop_tables)
        hits = result.where("known_category = predicted_category").count()
        assert hits > query_to_pandas(large_shop_tables, baseline_sql).hit.sum()

    @pytest.mark.parametrize("own_category", [None, "lamps", "kites", "unique"])
    def test_prediction_ignores_own_category(self, events_of, own_category):
        categories = [own_category, "lamps", "kites"]
        rows = [
            event(product=product, brand="acme", category_code=category, session=None)
            for product, category in enumerate(categories)
        ]
        predicted = collect_as_dict(
            predict_categories(events_of(rows)), "product_id", "predicted_category"
        )
        assert predicted[0] == "kites"
