"""Receipt-level features aggregated from line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tillroll.functions.scalars import has_text, line_amount, normalize_description
from tillroll.schema import NOT_FOUND_MARKER


def with_line_statistics(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Add item totals, maximums and missing-data rates per receipt; null if it has no items."""
    is_not_found = normalize_description("description").eqNullSafe(NOT_FOUND_MARKER)
    item_stats = items.groupBy("receipt_id").agg(
        count("*").alias("item_rows"),
        F.sum(line_amount()).alias("line_total"),
        F.sum("quantity_purchased").alias("units"),
        F.max("final_price").alias("highest_price"),
        F.max("quantity_purchased").alias("highest_quantity"),
        avg((~has_text("barcode")).cast("int")).alias("missing_barcode_share"),
        avg(is_not_found.cast("int")).alias("unread_share"),
    )
    return receipts.join(item_stats, "receipt_id", "left")
