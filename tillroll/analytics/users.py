"""User activity, retention and value metrics.

Receipts are pre-aggregated to one row per user and day (or month) before any join or window.
This limits skew: even the most active user has at most one row per calendar period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.functions.scalars import to_cents, month_label, month_index, sum_or_zero
from tillroll.operators.quantiles import banded_running_counts
from tillroll.reports.purchases import resolve_reporting_date
from tillroll.reports.statuses import filter_by_status
from tillroll.schema import ACCEPTED
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
TOP_SCORE = 5


def build_points_ledger(receipts_df: DataFrame) -> DataFrame:
    """Aggregate points per user and award date, with a running total."""
    user_window = Window.partitionBy("user_id").orderBy("award_date")
    return (
        receipts_df.dropna(subset=["user_id", "points_awarded_date"])
        .groupBy("user_id", col("points_awarded_date").alias("award_date"))
        .agg(
            count("*").alias("receipt_count"),
            sum_or_zero("points_earned").alias("points"),
            sum_or_zero("bonus_points_earned").alias("bonus_points"),
        )
        .withColumn("running_points", F.sum("points").over(user_window))
    )


def compute_cohort_retention(tables: Tables) -> DataFrame:
    """Compute active users and retention for each monthly cohort by months since signup."""
    cohort_users_df = tables.users.dropna(subset="created_date").select(
        "user_id",
        month_label("created_date").alias("cohort_month"),
        month_index("created_date").alias("signup_month"),
    )
    cohort_sizes_df = cohort_users_df.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    activity_df = (
        tables.receipts.groupBy(
            "user_id", month_index("scanned_date").alias("scan_month")
        )
        .count()
        .join(cohort_users_df, "user_id")
        .withColumn("months_since", col("scan_month") - col("signup_month"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_users"), F.sum("count").alias("receipt_count"))
    )
    return activity_df.join(cohort_sizes_df, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        "receipt_count",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def count_rolling_active_users(
    receipts_df: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Return exact active user counts for the trailing windows ending on each scan date.

    Each day is attributed to the user's latest scan on or before it, so users count once per day
    without a distinct count per window. Only daily totals are exploded over the days they cover.
    """
    scanned_df = receipts_df.dropna(subset="scanned_date")
    next_scan_date = lead("scanned_date").over(
        Window.partitionBy("user_id").orderBy("scanned_date")
    )
    covered_days = least(
        datediff(next_scan_date, "scanned_date"), lit(max(window_days))
    )

    def count_active_users(days: int) -> Column:
        return F.sum(when(col("age") < days, col("users")))

    return (
        scanned_df.groupBy("user_id", "scanned_date")
        .count()
        .withColumn("covered_days", covered_days)
        .groupBy("scanned_date", "covered_days")
        .agg(count("user_id").alias("users"), F.sum("count").alias("receipts"))
        .withColumn("age", explode(sequence(lit(0), col("covered_days") - 1)))
        .groupBy(date_add("scanned_date", "age").alias("scanned_date"))
        .agg(
            F.sum(when(col("age") == 0, col("receipts"))).alias("receipt_count"),
            *(count_active_users(days).alias(f"users_{days}d") for days in window_days),
        )
        .dropna(subset="receipt_count")
    )


def compute_rfm_scores(receipts_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Score users from 1 to 5 on recency, frequency and spend of their accepted receipts.

    Scores are quintiles based on the fraction of users with a strictly worse value, so ties get
    the same score. Score thresholds come from a histogram, which avoids a global sort of users.
    """
    user_metrics_df = materialize(
        filter_by_status(receipts_df, [ACCEPTED])
        .dropna(subset=["user_id", "scanned_date"])
        .withColumn(
            "age", datediff(resolve_reporting_date(receipts_df, as_of), "scanned_date")
        )
        .groupBy("user_id")
        .agg(
            F.min("age").alias("recency_days"),
            count("*").alias("receipt_count"),
            sum_or_zero(to_cents(col("total_spent")).try_cast("bigint")).alias(
                "spend_cents"
            ),
        )
    )
    ranking_exprs = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("receipt_count"),
        "spend_score": col("spend_cents"),
    }
    histogram_df = (
        user_metrics_df.withColumns(ranking_exprs)
        .unpivot([], list(ranking_exprs), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    thresholds_df = (
        banded_running_counts(histogram_df, ["measure"], "value")
        .groupBy(
            "measure", expr(f"int(1 + {TOP_SCORE} * below div total)").alias("score")
        )
        .agg(F.min("value").alias("start"))
    )
    # The collected array is small: at most one threshold per measure and score.
    thresholds = thresholds_df.agg(
        collect_list(struct("measure", "score", "start"))
    ).scalar()

    def compute_score(measure: str) -> Column:
        value = ranking_exprs[measure]
        thresholds_met = F.filter(
            "steps", lambda x: (x.measure == measure) & (x.start <= value)
        )
        return array_max(thresholds_met["score"])

    scores = {measure: compute_score(measure) for measure in ranking_exprs}
    return (
        user_metrics_df.withColumn("steps", thresholds)
        .withColumns(scores)
        .drop("steps")
    )
