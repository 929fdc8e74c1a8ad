"""Receipt header checks: reconciliation with line items and date order validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.scalars import line_amount
from tillroll.reports.purchases import join_users
from tillroll.sources.tables import Tables

AMOUNT_TOLERANCE = 0.005

# Each rule maps to its expected (earlier, later) date columns. Equal dates are valid.
DATE_RULES = {
    "scanned_before_purchase": ("purchase_date", "scanned_date"),
    "finished_before_scanned": ("scanned_date", "finished_date"),
    "awarded_before_finished": ("finished_date", "points_awarded_date"),
    "modified_before_created": ("create_date", "modify_date"),
    "scanned_before_signup": ("created_date", "scanned_date"),
}


def reconcile_totals(tables: Tables) -> DataFrame:
    """Check each header's total and unit count against the sums of its line items."""
    item_totals_df = tables.items.groupBy("receipt_id").agg(
        count("*").alias("item_rows"),
        F.sum(line_amount()).alias("line_total"),
        F.sum("quantity_purchased").alias("line_quantity"),
        bool_or(line_amount().isNull()).alias("lacks_amount"),
        bool_or(isnull("quantity_purchased")).alias("lacks_quantity"),
    )
    total_matches = F.abs(col("total_spent") - col("line_total")) < AMOUNT_TOLERANCE
    count_matches = col("item_count") == col("line_quantity")
    return (
        tables.receipts.join(item_totals_df, "receipt_id", "left")
        .fillna(0, ["item_rows", "line_total", "line_quantity"])
        .select(
            "receipt_id",
            "item_rows",
            "line_total",
            "line_quantity",
            _reconciliation_status(total_matches, col("lacks_amount")).alias(
                "total_check"
            ),
            _reconciliation_status(count_matches, col("lacks_quantity")).alias(
                "count_check"
            ),
        )
    )


def date_violations(tables: Tables) -> DataFrame:
    """Return one row per receipt and violated rule, with the gap between the dates in days."""
    date_gaps = [
        struct(lit(rule).alias("rule"), datediff(earlier, later).alias("gap_days"))
        for rule, (earlier, later) in DATE_RULES.items()
    ]
    return (
        join_users(
            tables.receipts, tables.users.select("user_id", "created_date"), "left"
        )
        .select("receipt_id", inline(array(*date_gaps)))
        .filter(col("gap_days") > 0)
    )


def _reconciliation_status(is_match: Column, has_incomplete_items: Column) -> Column:
    return (
        when(col("item_rows") == 0, "no_items")
        .when(has_incomplete_items | is_match.isNull(), "unknown")
        .when(is_match, "match")
        .otherwise("differs")
    )
