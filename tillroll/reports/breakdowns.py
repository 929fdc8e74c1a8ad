"""Brand breakdowns by normalized name, by category and manufacturer, and by user state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    nullif,
    row_number,
    struct,
    trim,
    upper,
)

from tillroll.functions.scalars import collation_key, line_amount, sum_or_zero
from tillroll.operators.ranking import keep_first, rank_within
from tillroll.operators.sizing import num_partitions_for
from tillroll.reports.purchases import (
    build_brand_purchases,
    join_catalog,
    join_receipts,
    join_users,
)
from tillroll.sources.tables import Tables

CATALOG_LEVELS = ("category", "cpg_id", "name")
BRANDS_PER_STATE = 3
ITEMS_PER_SORT = 500_000


def normalized_brand_totals(tables: Tables) -> DataFrame:
    """Aggregate brand totals, ignoring case and trailing spaces in barcodes and names."""
    normalized_tables = tables.replacing(
        items=tables.items.withColumn("barcode", collation_key("barcode")),
        brands=tables.brands.withColumn("barcode", collation_key("barcode")),
    )
    return (
        build_brand_purchases(normalized_tables)
        .groupBy(collation_key("name").alias("name_key"))
        .agg(
            count_distinct("receipt_id").alias("receipt_count"),
            F.sum(line_amount() * col("entries")).alias("total_spend"),
            count_distinct("name").alias("spellings"),
        )
    )


def category_spend_rollup(tables: Tables) -> DataFrame:
    """Roll up totals by category, manufacturer and brand. ``depth`` counts the grouping levels.

    Each barcode maps only to the catalog entry with the lowest ``brand_id``, so items count once.
    """
    catalog_entries = tables.brands.select("barcode", "brand_id", *CATALOG_LEVELS)
    catalog = keep_first(catalog_entries, "barcode", "brand_id").drop("brand_id")

    # Pre-aggregate by barcode so the row count per receipt is bounded by the catalog size.
    items = tables.items
    barcode_totals = (
        join_catalog(items, catalog_entries.select("barcode"), "left_semi")
        .groupBy("receipt_id", "barcode")
        .agg(count("*").alias("item_rows"), sum_or_zero(line_amount()).alias("spend"))
    )
    # Repartition explicitly: AQE would size partitions before the catalog join widens the rows.
    repartitioned = barcode_totals.repartition(
        num_partitions_for(items, ITEMS_PER_SORT), "receipt_id"
    )
    receipts = tables.receipts.select("receipt_id")
    lines = join_receipts(repartitioned, receipts, keys_from=items, spread_by="barcode")
    branded_lines = join_catalog(
        lines, catalog, keys_from=items, spread_by="receipt_id"
    )

    # A distinct count in a rollup would shuffle every row once per depth. Flagging a receipt's
    # first row in each group instead turns the counts into sums, which roll up cheaply.
    depths = range(len(CATALOG_LEVELS) + 1)
    flagged_lines = branded_lines.withColumns(
        {f"opens_{depth}": _is_first_in_group(depth) for depth in depths}
    )
    leaf_totals = flagged_lines.groupBy(*CATALOG_LEVELS).agg(
        F.sum("item_rows").alias("item_rows"),
        F.sum("spend").alias("spend"),
        *(count_if(f"opens_{depth}").alias(f"receipts_{depth}") for depth in depths),
    )
    totals = leaf_totals.rollup(*CATALOG_LEVELS).agg(
        (len(CATALOG_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("item_rows").alias("item_rows"),
        array(*(F.sum(f"receipts_{depth}") for depth in depths)).alias(
            "receipts_by_depth"
        ),
        F.sum("spend").alias("spend"),
    )
    receipt_count = get("receipts_by_depth", "depth").alias("receipt_count")
    return totals.select("depth", *CATALOG_LEVELS, "item_rows", receipt_count, "spend")


def state_top_brands(tables: Tables, max_rank: int = BRANDS_PER_STATE) -> DataFrame:
    """Return the top brands per user state, with their share of the state's branded receipts."""
    state = nullif(upper(trim("state")), lit("")).alias("state")
    receipts = join_users(tables.receipts, tables.users.select("user_id", state))
    is_first_brand = (
        row_number().over(Window.partitionBy("receipt_id").orderBy("name")) == 1
    )
    totals = (
        build_brand_purchases(tables.replacing(receipts=receipts), "user_id", "state")
        .select("receipt_id", "user_id", "state", "name")
        .distinct()
        .withColumn("opens_receipt", is_first_brand)
        .groupBy("state", "name")
        .agg(
            count("*").alias("receipt_count"),
            count_distinct("user_id").alias("buyer_count"),
            count_if("opens_receipt").alias("opened_receipts"),
        )
    )
    state_receipt_count = F.sum("opened_receipts").over(Window.partitionBy("state"))
    return totals.select(
        "state",
        "name",
        "receipt_count",
        "buyer_count",
        (col("receipt_count") / state_receipt_count).alias("receipt_share"),
        rank_within(["state"], "receipt_count").alias("brand_rank"),
    ).filter(col("brand_rank") <= max_rank)


def _is_first_in_group(depth: int) -> Column:
    """Flag each receipt's first row per group, grouping by the top ``depth`` catalog levels."""
    group_key = struct("receipt_id", *CATALOG_LEVELS[:depth])
    previous_key = lag(group_key).over(
        Window.partitionBy("receipt_id").orderBy(*CATALOG_LEVELS)
    )
    return ~previous_key.eqNullSafe(group_key)
