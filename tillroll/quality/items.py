"""Line item quality checks: missing values, unrecognized items and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, least, max_by

from tillroll.functions.scalars import (
    has_text,
    is_product_description,
    normalize_description,
)
from tillroll.operators.joins import join_dimension
from tillroll.operators.quantiles import banded_running_counts, median
from tillroll.operators.sizing import with_size_stats
from tillroll.schema import NOT_FOUND_MARKER
from tillroll.sources.scratch import materialize

OUTLIER_FACTOR = 10.0
MIN_PRICES = 10


def bad_items(items_df: DataFrame) -> DataFrame:
    """Return items with a missing barcode, final price or quantity."""
    missing_price_or_quantity = isnull("final_price") | isnull("quantity_purchased")
    return items_df.filter(~has_text("barcode") | missing_price_or_quantity)


def bad_items_per_receipt(items_df: DataFrame) -> DataFrame:
    """Return ``(receipt_id, issue_count)``. An item with several missing values counts once."""
    return (
        bad_items(items_df).groupBy("receipt_id").agg(count("*").alias("issue_count"))
    )


def not_found_per_receipt(
    items_df: DataFrame, marker: str = NOT_FOUND_MARKER
) -> DataFrame:
    """Return ``(receipt_id, not_found_count)`` for items whose description equals ``marker``."""
    not_found_df = items_df.filter(col("description") == marker)
    return not_found_df.groupBy("receipt_id").agg(count("*").alias("not_found_count"))


def suggest_barcodes(items_df: DataFrame) -> DataFrame:
    """Suggest missing barcodes by majority vote of items with the same normalized description."""
    suggestions_df = (
        items_df.filter(has_text("barcode"))
        .groupBy(normalize_description("description").alias("wording"), "barcode")
        .count()
        .groupBy("wording")
        .agg(
            max_by("barcode", "count").alias("suggested_barcode"),
            F.max("count").alias("votes"),
            F.sum("count").alias("donor_rows"),
        )
        .filter(
            is_product_description(col("wording"))
            & (col("votes") * 2 > col("donor_rows"))
        )
    )
    missing_barcode_df = items_df.filter(~has_text("barcode")).withColumn(
        "wording", normalize_description("description")
    )
    return join_dimension(
        missing_barcode_df,
        with_size_stats(suggestions_df),
        "wording",
        spread_by="item_id",
    ).select("item_id", "suggested_barcode", "votes", "donor_rows")


def with_median_prices(items_df: DataFrame, min_prices: int = MIN_PRICES) -> DataFrame:
    """Return positively priced items with their barcode's exact ``median_price``.

    Barcodes with fewer than ``min_prices`` such items are excluded.
    """
    priced_df = items_df.filter(has_text("barcode") & (col("final_price") > 0))
    histogram_df = with_size_stats(priced_df.groupBy("barcode", "final_price").count())
    medians_df = (
        banded_running_counts(histogram_df, ["barcode"], "final_price")
        .filter(col("total") >= min_prices)
        .groupBy("barcode")
        .agg(
            median("final_price").alias("median_price"),
            F.sum("count").alias("price_rows"),
        )
    )
    return join_dimension(
        priced_df, materialize(medians_df), "barcode", spread_by="item_id"
    )


def price_outliers(
    items_df: DataFrame, factor: float = OUTLIER_FACTOR, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their barcode's exact median."""
    price = col("final_price")
    median_price = col("median_price")
    # Round so that floating-point error does not flag a price exactly at the threshold.
    ratio = F.round(greatest(price, median_price) / least(price, median_price), 9)
    return (
        with_median_prices(items_df, min_prices)
        .filter(ratio > factor)
        .select("item_id", "barcode", "final_price", "median_price", "price_rows")
    )
