"""Data marts that precompute joins for the reports: purchase facts and monthly brand counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, upper

from tillroll.functions.scalars import line_amount, month_label
from tillroll.ingest import normalize, quarantine
from tillroll.operators.joins import join_dimension, union_all
from tillroll.plans.incremental import ReceiptMerge, distinct_values
from tillroll.reports.brands import aggregate_monthly_totals
from tillroll.reports.purchases import flag_known_users, join_catalog, join_receipts
from tillroll.sources.exports import Export
from tillroll.sources.scratch import Intermediates, materialize
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import PartitionedWrite, Warehouse

PURCHASE_FACTS = "purchase_facts"
BRAND_COUNTS = "monthly_brand_counts"


def purchase_facts(tables: Tables) -> DataFrame:
    """Build a fact table with one row per item of a stored receipt and matching catalog entry.

    Items with no catalog match get a single row. ``brand_matches`` lets a report allocate an
    amount across the entries that share a barcode.
    """
    entries = tables.brands.select(
        "barcode", "brand_id", col("name").alias("brand_name")
    )
    match_counts = entries.groupBy("barcode").agg(
        count("*").cast("int").alias("brand_matches")
    )
    catalog = materialize(
        join_dimension(entries, match_counts, "barcode", spread_by="brand_id")
    )
    receipts = flag_known_users(
        tables.receipts, tables.users.select("user_id", "state")
    ).select(
        "receipt_id",
        "user_id",
        "known_user",
        "state",
        upper("status").alias("status"),
        month_label("purchase_date").alias("purchase_month"),
    )
    line_items = join_receipts(tables.items, receipts)
    return join_catalog(line_items, catalog, "left", keys_from=tables.items).select(
        "item_id",
        "receipt_id",
        "brand_id",
        "brand_name",
        coalesce("brand_matches", lit(0)).alias("brand_matches"),
        *receipts.drop("receipt_id").columns,
        line_amount().alias("line_amount"),
    )


def write_purchase_facts(tables: Tables, warehouse: Warehouse) -> None:
    """Overwrite the purchase fact table, partitioned by purchase month."""
    warehouse.replace(
        {PURCHASE_FACTS: PartitionedWrite(purchase_facts(tables), "purchase_month")}
    )


def brand_counts(tables: Tables) -> DataFrame:
    """Count distinct receipts per purchase month and brand name."""
    totals = aggregate_monthly_totals(tables).withColumnRenamed("name", "brand_name")
    return totals.select("month", "brand_name", "receipt_count")


def ensure_brand_counts(warehouse: Warehouse) -> None:
    """Fully recompute the brand counts if they are missing or older than their source tables."""
    latest_input_release = max(
        map(warehouse.changed_in, ("receipts", "items", "brands"))
    )
    if (
        BRAND_COUNTS not in warehouse
        or warehouse.changed_in(BRAND_COUNTS) < latest_input_release
    ):
        warehouse.replace(
            {BRAND_COUNTS: PartitionedWrite(brand_counts(warehouse.tables()), "month")}
        )


def upsert_receipts_and_counts(export: Export, warehouse: Warehouse) -> None:
    """Upsert receipts and incrementally update the brand counts from the changed receipts.

    A receipt contributes at most 1 to a count, so counts for replaced versions can be subtracted
    and those for upserted versions added. Counts are committed atomically with the merged tables,
    so each delta is applied exactly once. Only months with a nonzero delta are rewritten.
    """
    ensure_brand_counts(warehouse)
    with Intermediates() as scratch:
        parsed = normalize.stage_export(
            warehouse.spark, "receipts", export, scratch.table
        )
        merge = ReceiptMerge(parsed, warehouse, scratch)
        decrements = brand_counts(merge.leaving()).withColumn(
            "receipt_count", -col("receipt_count")
        )
        deltas = scratch.table(_net_counts(decrements, brand_counts(merge.arriving())))
        months = distinct_values(deltas, "month")
        counts = _net_counts(warehouse.read_parts(BRAND_COUNTS, months), deltas)
        warehouse.replace(
            {
                **merge.writes(),
                BRAND_COUNTS: PartitionedWrite(counts, "month", only=months),
                quarantine.REJECTED_LINES: quarantine.build_entries(
                    {"receipts": parsed}
                ),
            }
        )


def _net_counts(*counts: DataFrame) -> DataFrame:
    return (
        union_all(counts)
        .groupBy("month", "brand_name")
        .agg(F.sum("receipt_count").alias("receipt_count"))
        .filter(col("receipt_count") != 0)
    )
