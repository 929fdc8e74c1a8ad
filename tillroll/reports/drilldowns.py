"""Drill-down queries that give analysts the rows and aggregates behind the main reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, upper

from tillroll.functions.scalars import line_amount, format_money, month_label
from tillroll.ingest.normalize import fill_numeric_nulls
from tillroll.reports import brands, purchases, statuses
from tillroll.sources.data_folder import read_tables
from tillroll.sources.tables import Tables


def reviewed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected receipts."""
    return statuses.filter_by_status(read_tables(spark, data_dir).receipts)


def zero_filled_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with numeric nulls filled with 0, as the load would have stored them."""
    return fill_numeric_nulls(read_tables(spark, data_dir).receipts)


def receipt_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase month and scan month that each receipt is reported under."""
    return read_tables(spark, data_dir).receipts.select(
        "receipt_id",
        month_label("purchase_date").alias("purchase_month"),
        month_label("scanned_date").alias("scan_month"),
    )


def receipt_total_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's total, formatted as in the text report."""
    return read_tables(spark, data_dir).receipts.select(
        "receipt_id",
        "total_spent",
        format_money(col("total_spent")).alias("total_text"),
    )


def status_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status value with its normalized status and receipt count."""
    receipts = read_tables(spark, data_dir).receipts
    variant_counts = receipts.groupBy(col("status").alias("spelling")).agg(
        count("*").alias("receipt_count")
    )
    return variant_counts.select(
        "spelling", upper("spelling").alias("status"), "receipt_count"
    )


def item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid for each line item."""
    items = read_tables(spark, data_dir).items
    return items.select("item_id", "receipt_id", line_amount().alias("line_amount"))


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with their receipt's user, status and purchase date."""
    return _receipt_lines(read_tables(spark, data_dir))


def branded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt lines joined to the brand catalog, one row per matching entry."""
    return _branded_lines(read_tables(spark, data_dir))


def known_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known users' branded lines, which underlie the spend and transaction rankings."""
    return _branded_lines(
        purchases.filter_known_user_receipts(read_tables(spark, data_dir))
    )


def lines_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per receipt id."""
    items = read_tables(spark, data_dir).items
    return purchases.aggregate_units_per_receipt(items).select(
        "receipt_id", "item_rows"
    )


def units_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units purchased per barcode."""
    items = read_tables(spark, data_dir).items
    return items.groupBy("barcode").agg(
        F.sum("quantity_purchased").alias("total_items")
    )


def average_spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average spend on accepted and on rejected receipts."""
    receipts = statuses.filter_by_status(read_tables(spark, data_dir).receipts)
    return receipts.groupBy("user_id", "status").agg(
        avg("total_spent").alias("avg_spend")
    )


def receipts_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receipts per brand."""
    brand_purchases = purchases.build_brand_purchases(read_tables(spark, data_dir))
    return brands.aggregate_brand_totals(brand_purchases).select(
        "name", "receipt_count"
    )


def spend_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per brand for known users."""
    return purchases.aggregate_brand_spend(
        purchases.filter_known_user_receipts(read_tables(spark, data_dir))
    )


def top_brands_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by spend, to show how far ahead the top brand is."""
    return brands.select_top_by_spend(
        spend_per_brand(spark, data_dir), brands.TOP_BRANDS
    )


def top_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the names of the top five brands by receipt count."""
    return brands.top_brands_by_receipts(read_tables(spark, data_dir)).select("name")


def monthly_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receipts per brand and purchase month."""
    totals = brands.aggregate_monthly_totals(read_tables(spark, data_dir))
    return totals.select("name", "month", "receipt_count")


def monthly_brand_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands within each purchase month, with no rank cutoff."""
    return brands.rank_brands_by_month(
        brands.aggregate_monthly_totals(read_tables(spark, data_dir))
    )


def top_brands_by_scan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands per scan month, which is unaffected by misread purchase dates."""
    totals = brands.aggregate_monthly_totals(
        read_tables(spark, data_dir), "scanned_date"
    )
    return brands.select_monthly_top_brands(totals)


def scan_month_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands within each scan month, sorted by month (nulls first) and then rank."""
    totals = brands.aggregate_monthly_totals(
        read_tables(spark, data_dir), "scanned_date"
    )
    return brands.rank_brands_by_month(totals).orderBy(
        "month", "brand_rank", "brand_name"
    )


def _receipt_lines(tables: Tables) -> DataFrame:
    items = tables.items.select(
        "item_id", "receipt_id", "barcode", "final_price", "quantity_purchased"
    )
    receipts = tables.receipts.select(
        "receipt_id", "user_id", "status", "purchase_date"
    )
    return purchases.join_receipts(items, receipts)


def _branded_lines(tables: Tables) -> DataFrame:
    catalog = tables.brands.select("barcode", "brand_id", "name")
    return purchases.join_catalog(
        _receipt_lines(tables), catalog, keys_from=tables.items
    )
