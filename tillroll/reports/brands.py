"""Brand rankings by receipt count and spend: all-time, monthly and among new users.

Brands are grouped by name, and entries with a null name form one group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tillroll.functions.scalars import (
    to_cents,
    line_amount,
    month_label,
    month_index,
    sum_or_zero,
)
from tillroll.operators.ranking import rank_within, top_k
from tillroll.reports.purchases import (
    build_brand_purchases,
    aggregate_brand_spend,
    filter_recent_months,
    get_latest_scan_date,
    months_since_scan,
    filter_known_user_receipts,
    resolve_reporting_date,
    join_users,
)
from tillroll.sources.tables import Tables

TOP_BRANDS = 5
RANKED_BRANDS = 10
NEW_USER_MONTHS = 6


def aggregate_brand_totals(purchases_df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate distinct receipt count and total spend by brand name and ``group_keys``.

    An item's spend counts once per catalog entry with its barcode; the ``shared_barcodes`` check
    measures the resulting overcount.
    """
    return purchases_df.groupBy("name", *group_keys).agg(
        count_distinct("receipt_id").alias("receipt_count"),
        F.sum(line_amount() * col("entries")).alias("total_spend"),
    )


def aggregate_monthly_totals(
    tables: Tables, date_column: str = "purchase_date"
) -> DataFrame:
    """Aggregate brand totals by month of ``date_column``. Null dates are grouped as a null month."""
    return aggregate_brand_totals(
        build_brand_purchases(tables, month_label(date_column).alias("month")), "month"
    )


def select_top_by_receipts(totals_df: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """Return the top ``k`` brands in ``totals_df`` by receipt count."""
    return top_k(totals_df.select("name", "receipt_count"), k, "receipt_count", "name")


def select_top_by_transactions(totals_df: DataFrame) -> DataFrame:
    """Return the top brand in ``totals_df`` by receipt count, as ``(name, txn_count)``."""
    return select_top_by_receipts(totals_df, 1).withColumnRenamed(
        "receipt_count", "txn_count"
    )


def select_top_by_spend(totals_df: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` brands in ``totals_df`` by spend, compared in whole cents."""
    return top_k(
        totals_df.select("name", "total_spend"), k, to_cents(col("total_spend")), "name"
    )


def rank_brands_by_month(totals_df: DataFrame) -> DataFrame:
    """Rank brands by receipt count within each month of ``totals_df``."""
    return totals_df.select(
        col("name").alias("brand_name"),
        "month",
        "receipt_count",
        rank_within(["month"], "receipt_count").alias("brand_rank"),
    )


def select_monthly_top_brands(
    totals_df: DataFrame, max_rank: int = RANKED_BRANDS
) -> DataFrame:
    """Return the brands ranked ``max_rank`` or better in each month. Ties can add extra rows."""
    return rank_brands_by_month(totals_df).filter(col("brand_rank") <= max_rank)


def top_brands_by_receipts(tables: Tables, k: int = TOP_BRANDS) -> DataFrame:
    """Return the top ``k`` brands by receipt count across all dates, statuses and users."""
    return select_top_by_receipts(
        aggregate_brand_totals(build_brand_purchases(tables)), k
    )


def monthly_brand_ranking(tables: Tables, max_rank: int = RANKED_BRANDS) -> DataFrame:
    """Return the top brands per purchase month, ordered by month (nulls first) and rank."""
    top_brands_df = select_monthly_top_brands(
        aggregate_monthly_totals(tables), max_rank
    )
    return top_brands_df.orderBy("month", "brand_rank", "brand_name")


def top_brand_by_spend(tables: Tables) -> DataFrame:
    """Return the top brand by spend among the users in ``tables``."""
    return select_top_by_spend(
        aggregate_brand_spend(filter_known_user_receipts(tables))
    )


def top_brand_by_transactions(tables: Tables) -> DataFrame:
    """Return the top brand by receipt count among the users in ``tables``."""
    return select_top_by_transactions(
        aggregate_brand_totals(
            build_brand_purchases(filter_known_user_receipts(tables))
        )
    )


def top_brands_current_month(
    tables: Tables, as_of: date | None = None, k: int = TOP_BRANDS
) -> DataFrame:
    """Return the top ``k`` brands by number of receipts scanned in the reporting month."""
    reporting_date = as_of or get_latest_scan_date(tables.receipts)
    return top_brands_by_receipts(filter_recent_months(tables, reporting_date, 1), k)


def brand_month_over_month(
    tables: Tables, as_of: date | None = None, k: int = TOP_BRANDS
) -> DataFrame:
    """Return the reporting month's top brands with their prior calendar month's count and rank."""
    reporting_date = as_of or get_latest_scan_date(tables.receipts)
    months_ago = months_since_scan(lit(reporting_date).cast("date")).alias("age")
    totals_df = aggregate_brand_totals(
        build_brand_purchases(
            filter_recent_months(tables, reporting_date, 2), months_ago
        ),
        "age",
    )

    def get_month_value(month_offset: int, column: str) -> Column:
        return F.max(when(col("age") == month_offset, col(column)))

    rankings_df = (
        totals_df.withColumn("brand_rank", rank_within(["age"], "receipt_count"))
        .groupBy("name")
        .agg(
            get_month_value(0, "receipt_count").alias("receipt_count"),
            get_month_value(0, "brand_rank").alias("brand_rank"),
            get_month_value(1, "receipt_count").alias("prev_count"),
            get_month_value(1, "brand_rank").alias("prev_rank"),
        )
    )
    return top_k(rankings_df.dropna(subset="receipt_count"), k, "receipt_count", "name")


def filter_new_users(
    tables: Tables, as_of: date | None = None, months: int = NEW_USER_MONTHS
) -> Tables:
    """Keep users who signed up in the ``months`` up to the reporting date, both bounds inclusive."""
    reporting_date = resolve_reporting_date(tables.receipts, as_of)
    is_new = col("created_date").between(
        add_months(reporting_date, -months), reporting_date
    )
    return tables.replacing(users=tables.users.filter(is_new))


def new_user_brands_by_month(
    tables: Tables, months: int = NEW_USER_MONTHS
) -> DataFrame:
    """Return the top brands among each month's new users, as of the end of that month.

    A receipt counts from the later of its scan month and its user's sign-up month until the user
    is no longer new. Purchases are pre-aggregated by that month range, so only the totals are
    exploded to one row per month.
    """
    signup_month = month_index("created_date")
    scan_month = month_index("scanned_date")
    scanned_df = tables.receipts.dropna(subset="scanned_date")
    receipt_ranges_df = (
        join_users(scanned_df, tables.users.select("user_id", "created_date"))
        .withColumns(
            {
                "first": greatest(signup_month, scan_month),
                "last": signup_month + months - 1,
            }
        )
        .filter(col("first") <= col("last"))
    )
    purchases_df = build_brand_purchases(
        tables.replacing(receipts=receipt_ranges_df), "first", "last"
    )
    monthly_totals_df = (
        aggregate_brand_totals(purchases_df, "first", "last")
        .withColumn("month_no", explode(sequence("first", "last")))
        .groupBy("month_no", "name")
        .agg(
            sum_or_zero("total_spend").alias("spend"),
            F.sum("receipt_count").alias("receipts"),
        )
    )
    top_brands_df = monthly_totals_df.groupBy("month_no").agg(
        F.min(struct(-to_cents(col("spend")), "name", "spend")).alias("by_spend"),
        F.min(struct(-col("receipts"), "name", "receipts")).alias("by_receipts"),
    )
    scan_months_df = (
        scanned_df.select(trunc("scanned_date", "month").alias("scanned_date"))
        .distinct()
        .select(
            scan_month.alias("month_no"), month_label("scanned_date").alias("month")
        )
    )
    return top_brands_df.join(scan_months_df, "month_no").select(
        "month",
        col("by_spend.name").alias("spend_brand"),
        col("by_spend.spend").alias("total_spend"),
        col("by_receipts.name").alias("txn_brand"),
        col("by_receipts.receipts").alias("txn_count"),
    )
