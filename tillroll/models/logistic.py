"""Logistic regression on named numeric features."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, lit, when

REGULARIZATION = 0.01
MAX_ITERATIONS = 30


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble features into an array of doubles, replacing null and non-finite values with 0."""
    values = [feature.cast("double") for feature in features.values()]
    return array(
        *(when(F.abs(value) < float("inf"), value).otherwise(0.0) for value in values)
    )


def fit_and_save(train_df: DataFrame, feature_count: int, path: str) -> None:
    """Fit a model on ``(label, features)`` rows and save it to ``path``.

    One all-zero example per class serves as a prior, so a model can be fitted even when the
    training data is empty or contains only one class.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int"), array_repeat(lit(0.0), feature_count)
    )
    augmented_df = train_df.select("label", "features").union(prior)
    estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS)
    estimator.fit(
        augmented_df.withColumn("features", array_to_vector("features"))
    ).save(path)


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Replace ``features`` with the probability of label 1 from the model saved at ``path``."""
    model = LogisticRegressionModel.load(path)
    scored = model.transform(df.withColumn("features", array_to_vector("features")))
    # Round for reproducibility: later digits depend on task aggregation order during training.
    probability = F.round(vector_to_array("probability")[1], 8)
    return scored.select(*df.drop("features").columns, probability.alias(output_col))
