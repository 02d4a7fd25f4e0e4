"""Segment buyers by their browsing and spending patterns."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from tillscope.functions.metrics import count_type
from tillscope.functions.money import amount_paid
from tillscope.workspace import materialize

PROFILE_FEATURES = ("num_views", "num_carts", "num_purchases", "spending")


def build_buyer_profiles(events: DataFrame) -> DataFrame:
    """Aggregate views, carts, purchases and spending for each identified user with a purchase."""
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *map(count_type, ("view", "cart", "purchase")),
            zeroifnull(F.sum(amount_paid())).alias("spending"),
        )
        .filter(col("num_purchases") > 0)
    )


def segment_buyers(
    events: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each buyer's profile and k-means ``segment``, numbered by ascending spending.

    Features are log-transformed and scaled to unit variance, so that neither a reseller nor the
    currency unit dominates the clustering.
    """
    buyers = materialize(build_buyer_profiles(events))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0).cast("long"))
    log_features = array(*(log1p(greatest(name, lit(0))) for name in PROFILE_FEATURES))
    buyer_vectors = buyers.withColumn("logs", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logs", outputCol="features"),
        # The block solver fails when there are fewer distinct buyers than segments.
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(buyer_vectors)

    centroids = model.stages[-1].clusterCenters()
    clusters_by_spending = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spending), col("prediction")) - 1
    return model.transform(buyer_vectors).select(
        *buyers.columns, segment.alias("segment")
    )
