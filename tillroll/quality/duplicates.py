"""Detect duplicate receipt submissions and the accounts that share receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, struct

from tillroll.functions.scalars import non_null_equal, has_text
from tillroll.operators.components import components_by_shared_key
from tillroll.operators.fingerprints import multiset_fingerprint
from tillroll.operators.joins import join_dimension
from tillroll.operators.similarity import similar_sets
from tillroll.operators.sizing import with_size_stats
from tillroll.reports.purchases import join_receipts
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

# Shorter receipts match by chance too often, causing false positives.
MIN_FINGERPRINT_LINES = 3
MIN_BARCODES = 5

MIN_SIMILARITY = 0.8


def with_receipt_fingerprints(
    tables: Tables, min_lines: int = MIN_FINGERPRINT_LINES
) -> DataFrame:
    """Return receipts with a ``paper`` fingerprint shared by scans of the same physical receipt.

    The fingerprint combines the purchase date, the total and the line items, ignoring their order.
    """
    item_fingerprints_df = (
        tables.items.groupBy("receipt_id")
        .agg(
            count("*").alias("line_count"),
            multiset_fingerprint(
                ["barcode", "final_price", "quantity_purchased"]
            ).alias("lines"),
        )
        .filter(col("line_count") >= min_lines)
    )
    # Adding 0.0 normalizes -0.0 to 0.0; they are numerically equal but differ as strings.
    fingerprint = concat_ws("|", "purchase_date", col("total_spent") + 0.0, "lines")
    return (
        tables.receipts.dropna(subset=["purchase_date", "total_spent"])
        .join(item_fingerprints_df, "receipt_id")
        .withColumn("paper", fingerprint)
        .drop("line_count", "lines")
    )


def resubmissions(tables: Tables, min_lines: int = MIN_FINGERPRINT_LINES) -> DataFrame:
    """Return each duplicate scan with the points it earned and the earliest scan's receipt ID."""
    scans_df = materialize(
        with_receipt_fingerprints(tables, min_lines).select(
            "paper", "receipt_id", "user_id", "scanned_date", "points_earned"
        )
    )
    earliest_scan = F.min(
        struct(isnull("scanned_date"), "scanned_date", "receipt_id", "user_id")
    )
    originals_df = (
        scans_df.groupBy("paper")
        .agg(
            earliest_scan["receipt_id"].alias("original_id"),
            earliest_scan["user_id"].alias("original_user"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return (
        join_dimension(
            scans_df, with_size_stats(originals_df), "paper", spread_by="receipt_id"
        )
        .filter(col("receipt_id") != col("original_id"))
        .select(
            "receipt_id",
            "original_id",
            "group_size",
            non_null_equal("user_id", "original_user").alias("same_user"),
            "points_earned",
        )
    )


def sharing_rings(tables: Tables, min_lines: int = MIN_FINGERPRINT_LINES) -> DataFrame:
    """Find connected components of users linked by shared receipt fingerprints."""
    user_fingerprints_df = materialize(
        with_receipt_fingerprints(tables, min_lines)
        .select("paper", "user_id")
        .dropna()
        .distinct()
    )
    members_df = components_by_shared_key(
        user_fingerprints_df, "user_id", "paper"
    ).toDF("user_id", "ring_id")
    # Users who share a fingerprint are in the same ring, so count it for only one of them.
    shared_counts_df = (
        user_fingerprints_df.groupBy("paper")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("holder_count"))
        .filter(col("holder_count") > 1)
        .groupBy("user_id")
        .count()
    )
    rings_df = (
        members_df.join(shared_counts_df, "user_id", "left")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_size"), F.sum("count").alias("shared_papers"))
    )
    return join_dimension(
        members_df, with_size_stats(rings_df), "ring_id", spread_by="user_id"
    ).select("user_id", "ring_id", "ring_size", "shared_papers")


def near_duplicates(
    tables: Tables,
    min_similarity: float = MIN_SIMILARITY,
    min_barcodes: int = MIN_BARCODES,
) -> DataFrame:
    """Find all receipt pairs with the same purchase date and nearly identical barcode sets."""
    purchase_dates_df = tables.receipts.select("receipt_id", "purchase_date").dropna()
    barcodes_df = (
        join_receipts(tables.items.filter(has_text("barcode")), purchase_dates_df)
        .select("receipt_id", "purchase_date", "barcode")
        .distinct()
    )
    pairs_df = similar_sets(
        barcodes_df.toDF("id", "block", "token"), min_similarity, min_barcodes
    )

    receipt_users_df = tables.receipts.select("receipt_id", "user_id")
    pairs_df = join_dimension(
        with_size_stats(pairs_df),
        receipt_users_df.toDF("id_a", "user_a"),
        "id_a",
        spread_by="id_b",
    )
    pairs_df = join_dimension(
        with_size_stats(pairs_df),
        receipt_users_df.toDF("id_b", "user_b"),
        "id_b",
        spread_by="id_a",
    )
    return pairs_df.select(
        col("id_a").alias("receipt_a"),
        col("id_b").alias("receipt_b"),
        col("shared").cast("int").alias("shared_barcodes"),
        "similarity",
        non_null_equal("user_a", "user_b").alias("same_user"),
    )
