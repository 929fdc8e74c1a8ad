"""Time-based holdout splits and model evaluation metrics."""

import json
import logging
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillroll.functions.scalars import sum_or_zero
from tillroll.reports.purchases import get_latest_scan_date
from tillroll.sources import files

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 90


def holdout_cutoff(receipts: DataFrame) -> date:
    """Return the last date of the training period, or an arbitrary date if there are no scans."""
    return (get_latest_scan_date(receipts) or date(1970, 1, 1)) - timedelta(
        HOLDOUT_DAYS
    )


def evaluate_auc(scored: DataFrame, probability_col: str) -> dict:
    """Compute ROC AUC on rows with a ``label``. The AUC is None unless both classes are present."""
    labelled = scored.dropna(subset="label")
    n_rows, n_positives = labelled.agg(count("*"), count_if(col("label") == 1)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    auc = evaluator.evaluate(labelled) if 0 < n_positives < n_rows else None
    return {"labelled_rows": n_rows, "positives": n_positives, "area_under_roc": auc}


def accuracy(
    holdout_df: DataFrame, is_correct: Column, weight: Column | int = 1
) -> dict:
    """Compute the fraction of correct predictions, weighting each row by ``weight``."""
    n_rows, n_correct = holdout_df.agg(
        sum_or_zero(lit(weight)), sum_or_zero(when(is_correct, weight))
    ).first()
    return {"held_out_rows": n_rows, "accuracy": n_correct / n_rows if n_rows else None}


def record_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log a model's figures and keep them beside it as ``metrics.json``."""
    log.info("Model in %s: %s", folder, metrics)
    files.create_text(spark, f"{folder}/metrics.json", json.dumps(metrics, indent=2))
