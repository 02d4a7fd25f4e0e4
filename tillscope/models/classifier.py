"""Logistic regression training and scoring for the binary classification models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a classifier on non-null features and a boolean label, and save it to a new directory."""
    # Add one all-zero example per class so that the fit is defined even when the training data
    # is empty or has only one class.
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        col("id").cast("double").alias(label_col)
    )
    training_data = examples.select(
        *(col(name).cast("double") for name in (*feature_cols, label_col))
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(labelCol=label_col, regParam=0.001, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(training_data.unionByName(dummy_examples)).save(
        model_path
    )


def score_with_classifier(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column with the saved model's positive-class probability."""
    predictions = PipelineModel.load(model_path).transform(examples)
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )
