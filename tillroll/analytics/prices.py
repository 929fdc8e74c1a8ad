"""Month-over-month price changes for matched products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    min_by,
    trunc,
    when,
)

from tillroll.functions.scalars import month_label
from tillroll.operators.quantiles import banded_running_counts, median
from tillroll.operators.sizing import with_size_stats
from tillroll.reports.purchases import build_receipt_lines
from tillroll.sources.tables import Tables


def compute_category_price_index(tables: Tables) -> DataFrame:
    """Compute a chained price index (base 100) per category and scan month, unweighted by demand.

    Each barcode uses its monthly median price and the category of its lowest ``brand_id``.
    The monthly ratio is the geometric mean over barcodes also priced in the previous month.
    """
    priced_tables = tables.replacing(items=tables.items.filter(col("final_price") > 0))
    lines_df = build_receipt_lines(
        priced_tables, trunc("scanned_date", "month").alias("month")
    )
    histogram_df = with_size_stats(
        lines_df.groupBy("barcode", "month", "final_price").count().dropna()
    )
    median_prices_df = (
        banded_running_counts(histogram_df, ["barcode", "month"], "final_price")
        .groupBy("barcode", "month")
        .agg(median("final_price").alias("price"))
    )
    barcode_window = Window.partitionBy("barcode").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(barcode_window), 1) == col(
        "month"
    )
    log_ratio = when(
        is_consecutive_month, log(col("price") / lag("price").over(barcode_window))
    )
    categories_df = tables.brands.groupBy("barcode").agg(
        min_by("category", "brand_id").alias("category")
    )
    monthly_df = (
        median_prices_df.withColumn("rise", log_ratio)
        .join(categories_df, "barcode")
        .groupBy("category", "month")
        .agg(
            count("*").alias("priced_barcodes"),
            count("rise").alias("matched_barcodes"),
            avg("rise").alias("rise"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month")
    cumulative_log_ratio = F.sum(coalesce("rise", lit(0.0))).over(category_window)
    return monthly_df.withColumn("price_index", 100 * exp(cumulative_log_ratio)).select(
        "category",
        month_label("month").alias("month"),
        "priced_barcodes",
        "matched_barcodes",
        exp("rise").alias("price_ratio"),
        "price_index",
    )
