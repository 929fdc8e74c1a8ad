"""Joins between users, receipts, items and brands, shared by all reports.

String keys are compared exactly and null keys never match. A barcode may have several catalog
entries. A generic barcode for loose goods or a very active user may account for a large share of
the rows, so all joins are skew-aware dimension lookups.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, trunc

from tillroll.functions.scalars import collation_key, line_amount, month_index
from tillroll.operators.joins import join_dimension
from tillroll.operators.sizing import fits_broadcast
from tillroll.sources.tables import Tables


def join_receipts(
    items: DataFrame,
    receipts: DataFrame,
    keys_from: DataFrame | None = None,
    spread_by: str = "item_id",
) -> DataFrame:
    """Inner join items to receipts, dropping items with no matching receipt."""
    return join_dimension(
        items, receipts, "receipt_id", spread_by=spread_by, keys_from=keys_from
    )


def join_catalog(
    items: DataFrame,
    catalog: DataFrame,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    spread_by: str = "item_id",
) -> DataFrame:
    """Join items to every ``catalog`` row with the same barcode.

    If ``items`` is the result of an earlier join, pass its source table as ``keys_from``.
    """
    return join_dimension(
        items, catalog, "barcode", how, spread_by=spread_by, keys_from=keys_from
    )


def join_users(receipts: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Join receipts to users on ``user_id``."""
    return join_dimension(receipts, users, "user_id", how, spread_by="receipt_id")


def flag_known_users(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Left join receipts to users and flag the matches in ``known_user``."""
    known_users = users.withColumn("known_user", lit(True))
    return join_users(receipts, known_users, "left").fillna(False, "known_user")


def build_receipt_lines(tables: Tables, *receipt_columns: Column | str) -> DataFrame:
    """Join items to their receipts in preparation for the catalog join.

    Joining receipts first keeps brand names and their fan-out out of the one large shuffle. If
    the catalog's barcodes can be broadcast, unmatched items are also dropped before that shuffle.
    """
    items = tables.items
    barcodes = tables.brands.select("barcode")
    receipts = tables.receipts.select("receipt_id", *receipt_columns)
    if not fits_broadcast(receipts) and fits_broadcast(barcodes):
        items = join_catalog(items, barcodes, "left_semi")
    return join_dimension(
        items, receipts, "receipt_id", spread_by="item_id", keys_from=tables.items
    )


def build_brand_purchases(tables: Tables, *receipt_columns: Column | str) -> DataFrame:
    """Join items to receipts and brands, returning one row per item and matching brand ``name``.

    Catalog entries with the same barcode and name do not duplicate rows. They are counted in
    ``entries``, which is used to weight spend.
    """
    lines = build_receipt_lines(tables, *receipt_columns)
    return join_catalog(
        lines, _count_catalog_entries(tables.brands), keys_from=tables.items
    )


def aggregate_brand_spend(tables: Tables) -> DataFrame:
    """Return ``(name, total_spend)``, equivalent to aggregating ``build_brand_purchases``.

    Spend is pre-aggregated per barcode before the catalog join, which avoids skew from hot
    barcodes and fan-out from barcodes listed under many names.
    """
    return (
        build_receipt_lines(tables)
        .groupBy("barcode")
        .agg(F.sum(line_amount()).alias("spend"))
        .join(_count_catalog_entries(tables.brands), "barcode")
        .groupBy("name")
        .agg(F.sum(col("spend") * col("entries")).alias("total_spend"))
    )


def filter_known_user_receipts(tables: Tables) -> Tables:
    """Drop receipts whose user is not in the users table."""
    return tables.replacing(
        receipts=join_users(
            tables.receipts, tables.users.select("user_id"), "left_semi"
        )
    )


def normalize_keys(tables: Tables) -> Tables:
    """Normalize keys to emulate a database collation that ignores case and trailing spaces."""
    return tables.replacing(
        items=tables.items.withColumn("barcode", collation_key("barcode")),
        brands=tables.brands.withColumns(
            {"barcode": collation_key("barcode"), "name": collation_key("name")}
        ),
        receipts=tables.receipts.withColumn("status", collation_key("status")),
    )


def resolve_reporting_date(receipts: DataFrame, as_of: date | None = None) -> Column:
    """Return ``as_of`` or the latest scan date, never the system date, so reruns are reproducible.

    The date is collected eagerly because file skipping requires a filter on a literal.
    """
    return lit(as_of or get_latest_scan_date(receipts)).cast("date")


def get_latest_scan_date(receipts: DataFrame) -> date | None:
    return receipts.agg(F.max("scanned_date")).first()[0]


def months_since_scan(as_of: Column) -> Column:
    """Return the calendar months from the scan date to ``as_of``, or 0 within the same month."""
    return month_index(as_of) - month_index("scanned_date")


def filter_recent_months(tables: Tables, as_of: date | None, num_months: int) -> Tables:
    """Keep receipts scanned in the ``num_months`` calendar months through the ``as_of`` month."""
    month_indexes = (
        [as_of.year * 12 + as_of.month - 1 - offset for offset in range(num_months)]
        if as_of
        else []
    )
    pruned_tables = tables.pruned_to(
        [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indexes]
    )
    last_day = F.last_day(lit(as_of).cast("date"))
    first_day = add_months(trunc(last_day, "month"), 1 - num_months)
    is_recent = col("scanned_date").between(first_day, last_day)
    return pruned_tables.replacing(receipts=pruned_tables.receipts.filter(is_recent))


def aggregate_units_per_receipt(items: DataFrame) -> DataFrame:
    """Return ``(receipt_id, item_rows, units)``; ``units`` is null if no item has a quantity."""
    return items.groupBy("receipt_id").agg(
        count("*").alias("item_rows"), F.sum("quantity_purchased").alias("units")
    )


def _count_catalog_entries(brands: DataFrame) -> DataFrame:
    return brands.groupBy("barcode", "name").agg(count("*").alias("entries"))
