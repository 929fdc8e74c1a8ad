"""Entry points that fit and apply models on the tables stored in a data folder.

Each fitted model and its ``metrics.json`` are saved to a new run under ``target``, which defaults
to the session's scratch space. The holdout cutoff is 90 days before the latest scan.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    anomalies,
    attribution,
    forecast,
    lapse,
    recommendation,
    rejection,
    segments,
)
from tillroll.sources.data_folder import read_tables
from tillroll.sources.runs import new_run
from tillroll.sources.scratch import make_scratch_path
from tillroll.sources.tables import Tables

# A function that fits a model on the tables, saves it to a folder, and returns its predictions.
Model = Callable[[Tables, str], DataFrame]


def predict_receipt_rejection(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the rejection probability of each receipt scanned after the cutoff."""
    return _fit_and_apply(rejection.predict_rejections, spark, data_dir, target)


def predict_user_lapse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each previously active user's probability of no scans in the 90 days after the cutoff."""
    return _fit_and_apply(lapse.predict_lapses, spark, data_dir, target)


def infer_item_brand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer brands from receipt descriptions for items left unmatched by the barcode join."""
    return _fit_and_apply(attribution.infer_item_brands, spark, data_dir, target)


def infer_brand_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer missing catalog categories with a model trained on the categorized entries."""
    return _fit_and_apply(attribution.infer_categories, spark, data_dir, target)


def cluster_users_by_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster users into six segments by the category mix of their purchases."""
    return _fit_and_apply(segments.segment_users, spark, data_dir, target)


def recommend_brands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recommend ten brands each user has not bought, based on similar users' purchases."""
    return _fit_and_apply(recommendation.recommend_brands, spark, data_dir, target)


def forecast_brand_receipts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each brand's receipt count for the latest month and a forecast from earlier months."""
    return _fit_and_apply(forecast.forecast_brand_receipts, spark, data_dir, target)


def receipt_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank receipts by anomalies in totals, points, timing and items, and report the main reason."""
    return anomalies.anomaly_scores(read_tables(spark, data_dir))


def _fit_and_apply(
    model: Model, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    with new_run(spark, target or make_scratch_path(spark, model.__name__)) as folder:
        return model(read_tables(spark, data_dir), folder)
