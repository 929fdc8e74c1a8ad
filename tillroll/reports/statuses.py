"""Receipt metrics by review status. Statuses are case-insensitive but are not trimmed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, upper

from tillroll.functions.scalars import month_label, sum_or_zero
from tillroll.operators.joins import join_on_groups
from tillroll.operators.quantiles import percentile, running_counts
from tillroll.reports.purchases import aggregate_units_per_receipt
from tillroll.schema import REVIEW_OUTCOMES
from tillroll.sources.tables import Tables


def filter_by_status(
    receipts: DataFrame, statuses: Sequence[str] = REVIEW_OUTCOMES
) -> DataFrame:
    """Uppercase the status column and keep the receipts that match one of ``statuses``."""
    normalized_statuses = [status.upper() for status in statuses]
    return receipts.withColumn("status", upper("status")).filter(
        col("status").isin(normalized_statuses)
    )


def avg_spend_by_status(
    tables: Tables, statuses: Sequence[str] = REVIEW_OUTCOMES
) -> DataFrame:
    """Average receipt totals per status, including totals zero-filled on load but not nulls."""
    receipts = filter_by_status(tables.receipts, statuses)
    return receipts.groupBy("status").agg(avg("total_spent").alias("avg_spend"))


def items_by_status(
    tables: Tables, statuses: Sequence[str] = REVIEW_OUTCOMES
) -> DataFrame:
    """Sum units purchased per status, using line items rather than the receipt's ``item_count``."""
    return (
        filter_by_status(tables.receipts, statuses)
        .join(aggregate_units_per_receipt(tables.items), "receipt_id")
        .groupBy("status")
        .agg(F.sum("units").alias("total_items"))
    )


def monthly_status_summary(tables: Tables) -> DataFrame:
    """Summarize volume, spend, points, units and review time by scan month and status."""
    group_columns = ["scan_month", "status"]
    receipts = tables.receipts.withColumns(
        {
            "scan_month": month_label("scanned_date"),
            "status": upper("status"),
            "review_days": datediff("finished_date", "scanned_date"),
        }
    )
    totals = (
        receipts.join(aggregate_units_per_receipt(tables.items), "receipt_id", "left")
        .groupBy(group_columns)
        .agg(
            count("*").alias("receipt_count"),
            count_distinct("user_id").alias("user_count"),
            avg("total_spent").alias("avg_spend"),
            sum_or_zero("points_earned").alias("total_points"),
            sum_or_zero("units").alias("total_items"),
        )
    )
    duration_counts = (
        receipts.filter(col("review_days") >= 0)
        .groupBy(*group_columns, "review_days")
        .count()
    )
    review_percentiles = (
        running_counts(duration_counts, group_columns, "review_days")
        .groupBy(group_columns)
        .agg(percentile("review_days", 90).alias("p90_review_days"))
    )
    return join_on_groups(totals, review_percentiles, group_columns, "left")
