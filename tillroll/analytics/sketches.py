"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    input_file_block_start,
    input_file_name,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    upper,
    when,
    xxhash64,
)

from tillroll.functions.scalars import has_text, month_label
from tillroll.reports.purchases import build_brand_purchases
from tillroll.sources.tables import Tables

# 2^13 registers: a standard error of 1.15% in at most 8 KB.
HLL_LG_CONFIG_K = 13

SPEND_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error within a group is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

MIN_BARCODE_SHARE = 0.0015
# With this many counters, the error in an estimated count is at most 0.02% of all rows.
BARCODE_COUNTERS = 20_000
# Partial sketches are first merged into this many groups so that no single task reads them all.
MERGE_GROUPS = 256


def build_reach_sketches(tables: Tables) -> DataFrame:
    """Build HyperLogLog sketches of receipts and buyers per brand name and scan month."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, but they are valid IDs.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed, HLL_LG_CONFIG_K)

    return (
        build_brand_purchases(
            tables, "user_id", month_label("scanned_date").alias("period")
        )
        .dropna(subset="period")
        .groupBy("name", "period")
        .agg(
            build_hll_sketch("receipt_id").alias("receipts"),
            build_hll_sketch("user_id").alias("buyers"),
        )
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per brand and month, merging sketches for the ``all`` period."""
    all_time_df = sketches_df.groupBy("name").agg(
        lit("all").alias("period"),
        hll_union_agg("receipts").alias("receipts"),
        hll_union_agg("buyers").alias("buyers"),
    )
    return sketches_df.unionByName(all_time_df).select(
        "name",
        "period",
        hll_sketch_estimate("receipts").alias("receipt_estimate"),
        hll_sketch_estimate("buyers").alias("buyer_estimate"),
    )


def estimate_spend_quantiles(
    receipts_df: DataFrame, percentiles: Sequence[int] = SPEND_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the receipt total for each status."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        receipts_df.filter(isnotnull("total_spent"))
        .groupBy(upper("status").alias("status"))
        .agg(
            count("*").alias("receipt_count"),
            percentile_approx("total_spent", probabilities, PERCENTILE_ACCURACY).alias(
                "spends"
            ),
        )
        .select(
            "status",
            "receipt_count",
            inline(arrays_zip(lit(list(percentiles)), "spends")).alias(
                "percentile", "spend"
            ),
        )
        .select("status", "percentile", "receipt_count", "spend")
    )


def find_frequent_barcodes(
    items_df: DataFrame, min_share: float = MIN_BARCODE_SHARE
) -> DataFrame:
    """Find barcodes estimated to account for at least ``min_share`` of items with a barcode."""
    block_hash = F.hash(input_file_name(), input_file_block_start())
    partial_sketches_df = (
        items_df.filter(has_text("barcode"))
        .groupBy(pmod(block_hash, lit(MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(barcode, {BARCODE_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    max_candidates = min(BARCODE_COUNTERS, int(2 / min_share))
    combine_sql = f"approx_top_k_combine(sketch, {BARCODE_COUNTERS})"
    return (
        # Group by a constant: in a global aggregation, a task with no sketches to merge would fail.
        partial_sketches_df.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_estimate({combine_sql}, {max_candidates})").alias(
                "leaders"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline("leaders").alias("barcode", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= col("total_rows") * min_share)
    )
