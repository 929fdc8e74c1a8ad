"""Predict which newly scanned receipts are likely to be rejected in review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lit,
    log1p,
    upper,
    when,
)

from tillroll.functions.scalars import signed_log
from tillroll.models import evaluation, logistic
from tillroll.models.receipt_features import with_line_statistics
from tillroll.operators.sizing import with_size_stats
from tillroll.reports.purchases import join_users
from tillroll.schema import ACCEPTED, REJECTED
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

# Smoothing prior: at this many reviews, a user's rejection rate and the global rate weigh equally.
USER_PRIOR_REVIEWS = 5
# Receipt age rules are step functions, which a linear term cannot capture.
AGE_THRESHOLDS_DAYS = (7, 14, 30)


def predict_rejections(tables: Tables, folder: str) -> DataFrame:
    """Train on reviewed receipts up to the cutoff and score every receipt scanned after it.

    Features use only data available at scan time. Saves the model and its metrics to ``folder``.
    """
    status = upper("status")
    receipts = tables.receipts.dropna(subset="scanned_date").withColumns(
        {
            "label": when(status == REJECTED, 1).when(status == ACCEPTED, 0),
            "is_past": col("scanned_date")
            <= evaluation.holdout_cutoff(tables.receipts),
        }
    )
    features = _features()
    examples = materialize(
        with_line_statistics(
            _with_user_rejection_history(receipts), tables.items
        ).select(
            "receipt_id",
            "label",
            "is_past",
            logistic.feature_array(features).alias("features"),
        )
    )
    model_path = f"{folder}/model"
    logistic.fit_and_save(
        examples.filter("is_past").dropna(subset="label"), len(features), model_path
    )
    holdout = examples.filter(~col("is_past")).drop("is_past")
    scored = logistic.with_probability(holdout, model_path, "reject_probability")
    metrics = evaluation.evaluate_auc(scored, "reject_probability")
    evaluation.record_metrics(scored.sparkSession, folder, metrics)
    return scored


def _with_user_rejection_history(receipts: DataFrame) -> DataFrame:
    """Add the smoothed rejection rate of the user's other past receipts, minus the global rate."""
    past_label = when(col("is_past"), col("label"))
    global_rate = receipts.agg(avg(past_label)).scalar()
    history = receipts.groupBy("user_id").agg(
        count(past_label).alias("reviews"), F.sum(past_label).alias("rejections")
    )
    # Exclude each training example's own label to prevent target leakage.
    reviews = col("reviews") - past_label.isNotNull().cast("int")
    rejections = col("rejections") - coalesce(past_label, lit(0))
    excess = (rejections - reviews * global_rate) / (reviews + USER_PRIOR_REVIEWS)
    return join_users(receipts, with_size_stats(history), "left").withColumn(
        "user_record", excess
    )


def _features() -> dict[str, Column]:
    age = datediff("scanned_date", "purchase_date")
    total = signed_log("total_spent")
    line_total = signed_log("line_total")
    return {
        "user_record": col("user_record"),
        "no_user": isnull("user_id"),
        "no_purchase_date": isnull("purchase_date"),
        "age": signed_log(age),
        **{f"older_than_{days}": age > days for days in AGE_THRESHOLDS_DAYS},
        "total": total,
        "total_mismatch": F.abs(total - line_total),
        "count_mismatch": col("item_count") != col("units"),
        "no_items": isnull("item_rows"),
        "item_rows": log1p("item_rows"),
        "missing_barcode_share": col("missing_barcode_share"),
        "unread_share": col("unread_share"),
        "highest_price": signed_log("highest_price"),
    }
