"""Join key checks: find rows that the report joins drop or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillroll.functions.scalars import has_text, line_amount, month_label, sum_or_zero
from tillroll.operators.edits import one_edit_apart
from tillroll.operators.joins import union_all
from tillroll.operators.ranking import top_k
from tillroll.reports.purchases import join_catalog
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

# Foreign key relationships as (child table, parent table, join key).
RELATIONSHIPS = (
    ("receipts", "users", "user_id"),
    ("items", "receipts", "receipt_id"),
    ("items", "brands", "barcode"),
)

TOP_UNMATCHED_LIMIT = 100


def orphan_keys(tables: Tables) -> DataFrame:
    """Count child rows with orphaned or null foreign keys for each relationship."""
    return union_all(
        count_orphans(tables[child], tables[parent], join_key).select(
            lit(f"{child}_{parent}").alias("relationship"), "*"
        )
        for child, parent, join_key in RELATIONSHIPS
    )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Count orphaned and null-key rows, pre-aggregating so hot and null keys cannot skew the join."""
    unmatched_df = (
        child_df.groupBy(join_key)
        .count()
        .join(parent_df.select(join_key), join_key, "left_anti")
    )
    return unmatched_df.agg(
        sum_or_zero(when(isnotnull(join_key), col("count"))).alias("orphan_count"),
        sum_or_zero(when(isnull(join_key), col("count"))).alias("null_key_count"),
    )


def shared_barcodes(tables: Tables) -> DataFrame:
    """Return barcodes with multiple catalog entries and the resulting overcounted spend."""
    duplicate_barcodes_df = (
        tables.brands.dropna(subset="barcode")
        .groupBy("barcode")
        .agg(
            count("*").alias("entry_count"), count_distinct("name").alias("name_count")
        )
        .filter(col("entry_count") > 1)
    )
    return (
        duplicate_barcodes_df.join(_sales_per_barcode(tables.items), "barcode", "left")
        .fillna(0, ["item_rows", "spend"])
        .withColumn("overcounted_spend", col("spend") * (col("entry_count") - 1))
    )


def brand_match_rate(tables: Tables) -> DataFrame:
    """Compute the item counts and spend attributable to any brand, per scan month."""
    catalog_df = tables.brands.filter(has_text("barcode")).select("barcode").distinct()
    is_matched = col("matched")
    receipt_totals_df = (
        join_catalog(tables.items, catalog_df.withColumn("matched", lit(True)), "left")
        .groupBy("receipt_id")
        .agg(
            count("*").alias("item_rows"),
            count_if(~has_text("barcode")).alias("missing_rows"),
            count_if(is_matched).alias("matched_rows"),
            sum_or_zero(line_amount()).alias("spend"),
            sum_or_zero(when(is_matched, line_amount())).alias("matched_spend"),
        )
    )
    scan_months_df = tables.receipts.select(
        "receipt_id", month_label("scanned_date").alias("scan_month")
    )
    monthly_totals_df = (
        receipt_totals_df.join(scan_months_df, "receipt_id")
        .groupBy("scan_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in receipt_totals_df.drop("receipt_id").columns
            )
        )
    )
    unmatched_count = col("item_rows") - col("missing_rows") - col("matched_rows")
    return monthly_totals_df.select(
        "scan_month",
        "item_rows",
        "missing_rows",
        "matched_rows",
        unmatched_count.alias("unmatched_rows"),
        (col("matched_rows") / col("item_rows")).alias("match_rate"),
        "spend",
        "matched_spend",
    )


def top_unmatched_barcodes(tables: Tables, k: int = TOP_UNMATCHED_LIMIT) -> DataFrame:
    """Return the most frequent barcodes not in the catalog, each with its most common description.

    The top ``k`` are selected by row count first, so the expensive aggregations run only on those.
    """
    sales_df = _sales_per_barcode(tables.items.filter(has_text("barcode")))
    unmatched_df = sales_df.join(
        tables.brands.select("barcode"), "barcode", "left_anti"
    )
    top_barcodes_df = materialize(top_k(unmatched_df, k, "item_rows", "barcode"))

    top_items_df = join_catalog(
        tables.items, top_barcodes_df.select("barcode"), "left_semi"
    )
    receipt_counts_df = top_items_df.groupBy("barcode").agg(
        count_distinct("receipt_id").alias("receipt_count")
    )
    most_frequent_first = struct(-col("count"), "description")
    descriptions_df = (
        top_items_df.filter(has_text("description"))
        .groupBy("barcode", "description")
        .count()
        .groupBy("barcode")
        .agg(min_by("description", most_frequent_first).alias("top_description"))
    )
    return (
        top_barcodes_df.join(receipt_counts_df, "barcode")
        .join(descriptions_df, "barcode", "left")
        .select("barcode", "item_rows", "receipt_count", "spend", "top_description")
    )


def misread_barcodes(tables: Tables) -> DataFrame:
    """For unmatched barcodes, suggest the best-selling catalog barcode at edit distance 1.

    Items are aggregated by barcode first, so repeated misreads add no matching cost.
    """
    sales_df = materialize(_sales_per_barcode(tables.items.filter(has_text("barcode"))))
    catalog_df = tables.brands.filter(has_text("barcode")).select("barcode").distinct()
    unmatched_df = sales_df.join(catalog_df, "barcode", "left_anti").select("barcode")
    candidate_sales_df = sales_df.select("barcode", "item_rows").toDF(
        "candidate", "sold"
    )
    best_seller_first = struct(-coalesce("sold", lit(0)), "candidate")
    return (
        one_edit_apart(unmatched_df, catalog_df.toDF("candidate"))
        .join(candidate_sales_df, "candidate", "left")
        .groupBy("barcode")
        .agg(
            count("*").alias("candidate_count"),
            min_by("candidate", best_seller_first).alias("suggested_barcode"),
        )
        .join(sales_df, "barcode")
    )


def _sales_per_barcode(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy("barcode").agg(
        count("*").alias("item_rows"), sum_or_zero(line_amount()).alias("spend")
    )
