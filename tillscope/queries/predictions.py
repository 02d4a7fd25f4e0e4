"""Model queries. Forward-looking models train on data before April 2020 and predict April."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.models import categories, segments
from tillscope.models.cart_conversion import predict_cart_conversion
from tillscope.models.forecast import forecast_turnover
from tillscope.models.recommendations import recommend_products
from tillscope.models.returning_users import predict_returning_users
from tillscope.queries.common import HOLDOUT_START, cast_amounts_to_double
from tillscope.sources.tables import read_in_small_splits, load_events
from tillscope.workspace import scratch_path


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a purchase within an hour for each cart in the holdout month."""
    model_path = scratch_path(spark, "cart_conversion")
    return predict_cart_conversion(
        load_events(spark, data_dir), HOLDOUT_START, model_path
    )


def returning_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each user active in March 2020 returns in April."""
    model_path = scratch_path(spark, "returning_users")
    return predict_returning_users(
        load_events(spark, data_dir), HOLDOUT_START, model_path
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer, excluding products they have already purchased."""
    return recommend_products(
        read_in_small_splits(load_events, spark, data_dir), HOLDOUT_START
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by activity and spending."""
    return cast_amounts_to_double(segments.segment_buyers(load_events(spark, data_dir)))


def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily turnover per category for the holdout month."""
    return cast_amounts_to_double(
        forecast_turnover(load_events(spark, data_dir), HOLDOUT_START)
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its brand, price and browsing context."""
    return categories.predict_categories(load_events(spark, data_dir))
