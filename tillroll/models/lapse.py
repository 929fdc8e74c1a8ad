"""Predict user churn: which users will stop scanning receipts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillroll.functions.scalars import signed_log
from tillroll.models import evaluation, logistic
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

LOOKBACK_DAYS = (30, 90, 180)


def predict_lapses(tables: Tables, folder: str) -> DataFrame:
    """Predict each user's probability of having no scans in the 90 days after the cutoff.

    Only users who scanned by the cutoff are scored. The model is trained on the preceding period,
    whose labels are known at the cutoff. The model and its metrics are saved to ``folder``.
    """
    cutoff = evaluation.holdout_cutoff(tables.receipts)
    scans = tables.receipts.select("user_id", "scanned_date").dropna()
    train_scans = scans.filter(col("scanned_date") <= cutoff)

    # Split a short history in half so that both the feature and label windows contain data.
    first_scan_date = train_scans.agg(F.min("scanned_date")).first()[0] or cutoff
    train_as_of_date = cutoff - min(
        timedelta(evaluation.HOLDOUT_DAYS), (cutoff - first_scan_date) / 2
    )

    model_path = f"{folder}/model"
    train_df = materialize(
        _user_features_as_of(train_scans, tables.users, train_as_of_date)
    )
    logistic.fit_and_save(train_df, len(_features()), model_path)
    holdout_df = materialize(_user_features_as_of(scans, tables.users, cutoff))
    scored = logistic.with_probability(holdout_df, model_path, "lapse_probability")
    metrics = evaluation.evaluate_auc(scored, "lapse_probability")
    evaluation.record_metrics(scored.sparkSession, folder, metrics)
    return scored


def _user_features_as_of(
    scans: DataFrame, users: DataFrame, as_of_date: date
) -> DataFrame:
    """Build user features from scans up to ``as_of_date``; ``label`` is 1 if no scans follow it."""
    age = datediff(lit(as_of_date), "scanned_date")
    past_age = when(age >= 0, age)
    user_activity = scans.groupBy("user_id").agg(
        F.min(past_age).alias("idle_days"),
        F.max(past_age).alias("days_since_first"),
        count(past_age).alias("scans"),
        *(count_if(past_age < days).alias(f"scans_{days}d") for days in LOOKBACK_DAYS),
        (F.min(age) >= 0).cast("int").alias("label"),
    )
    accounts = users.select(
        "user_id", datediff(lit(as_of_date), "created_date").alias("account_days")
    )
    features = logistic.feature_array(_features()).alias("features")
    return (
        user_activity.dropna(subset="idle_days")
        .join(accounts, "user_id", "left")
        .select("user_id", "idle_days", "label", features)
    )


def _features() -> dict[str, Column]:
    # Add 30 days to the active period so that a single scan does not imply one scan per day.
    scans_per_day = col("scans") / (col("days_since_first") - col("idle_days") + 30)
    return {
        "idle_days": log1p("idle_days"),
        "scans_overdue": log1p(col("idle_days") * scans_per_day),
        "days_since_first": log1p("days_since_first"),
        "scans": log1p("scans"),
        **{f"scans_{days}d": log1p(f"scans_{days}d") for days in LOOKBACK_DAYS},
        "account_days": signed_log(coalesce("account_days", "days_since_first")),
    }
