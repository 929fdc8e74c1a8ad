"""Market basket and repeat purchase analysis by brand.

A basket is the set of brand names on a receipt. Baskets of all sizes are included.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
)

from tillroll.operators.cooccurrence import cooccurrence_counts
from tillroll.operators.joins import join_dimension
from tillroll.operators.pagerank import pagerank
from tillroll.operators.quantiles import median, running_counts
from tillroll.operators.sizing import with_size_stats
from tillroll.reports.purchases import build_brand_purchases
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

MIN_PAIR_RECEIPTS = 5
MIN_SET_SUPPORT = 1 / 200
MIN_SET_RECEIPTS = 10


def basket_entries(tables: Tables) -> DataFrame:
    """Return distinct ``(receipt_id, name)`` pairs for brands with a non-null name."""
    return (
        build_brand_purchases(tables).select("receipt_id", "name").dropna().distinct()
    )


def compute_pair_affinity(
    tables: Tables, min_receipts: int = MIN_PAIR_RECEIPTS
) -> DataFrame:
    """Compute co-occurrence counts and ``lift`` (observed / expected count) for brand pairs."""
    basket_brands_df = materialize(basket_entries(tables))
    basket_count = basket_brands_df.agg(count_distinct("receipt_id")).scalar()
    brand_counts_df = with_size_stats(basket_brands_df.groupBy("name").count())
    expected_count = col("receipts_a") / basket_count * col("receipts_b")
    return (
        cooccurrence_counts(basket_brands_df, "receipt_id", "name")
        .toDF("name_a", "name_b", "pair_receipts")
        .filter(col("pair_receipts") >= min_receipts)
        .join(brand_counts_df.toDF("name_a", "receipts_a"), "name_a")
        .join(brand_counts_df.toDF("name_b", "receipts_b"), "name_b")
        .select("name_a", "name_b", "pair_receipts", "receipts_a", "receipts_b")
        .withColumn("lift", col("pair_receipts") / expected_count)
    )


def compute_copurchase_pagerank(tables: Tables, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the brand co-purchase graph, weighting edges by shared basket count."""
    basket_brands_df = materialize(basket_entries(tables))
    edges_df = cooccurrence_counts(basket_brands_df, "receipt_id", "name")
    ranks_df = pagerank(
        basket_brands_df.select("name").distinct(), edges_df, iterations
    )
    return ranks_df.withColumnRenamed("node", "name")


def find_frequent_itemsets(
    tables: Tables,
    min_support: float = MIN_SET_SUPPORT,
    min_receipts: int = MIN_SET_RECEIPTS,
) -> DataFrame:
    """Find all itemsets of two or more brands that meet both ``min_support`` and ``min_receipts``."""
    basket_brands_df = materialize(basket_entries(tables))
    basket_count = basket_brands_df.select("receipt_id").distinct().count()
    min_count = max(min_receipts, math.ceil(round(basket_count * min_support, 6)), 1)

    # Prune infrequent brands, which cannot appear in a frequent itemset. This bounds each basket
    # to (mean basket size / min_support) brands, regardless of receipt length.
    frequent_df = with_size_stats(
        basket_brands_df.groupBy("name").count().filter(col("count") >= min_count)
    )
    baskets_df = materialize(
        join_dimension(
            basket_brands_df,
            frequent_df.select("name"),
            "name",
            "left_semi",
            spread_by="receipt_id",
        )
        .groupBy("receipt_id")
        .agg(collect_list("name").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    # FPGrowth's support is relative to the pruned input. Subtract 0.5 so rounding drops no itemsets.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets_df.count(), 1))
    # Use many partitions, since each one holds the FP-trees for its brands in memory.
    num_partitions = get_shuffle_partitions(baskets_df.sparkSession)
    itemsets_df = (
        FPGrowth(minSupport=adjusted_support, numPartitions=num_partitions)
        .fit(baskets_df)
        .freqItemsets
    )
    return itemsets_df.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "|").alias("names"),
        size("items").alias("set_size"),
        col("freq").alias("receipt_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )


def summarize_repeat_buyers(tables: Tables) -> DataFrame:
    """Return per-brand counts of repeat buyers (2+ purchase dates) and the median gap in days."""
    purchase_days_df = (
        build_brand_purchases(tables, "user_id", "purchase_date")
        .select("name", "user_id", "purchase_date")
        .dropna()
        .distinct()
    )
    buyer_window = Window.partitionBy("name", "user_id").orderBy("purchase_date")
    gap_histogram_df = (
        purchase_days_df.select(
            "name",
            row_number().over(buyer_window).alias("visit"),
            datediff("purchase_date", lag("purchase_date").over(buyer_window)).alias(
                "gap"
            ),
        )
        .groupBy("name", "gap")
        .agg(
            count("gap").alias("count"),
            count_if(col("visit") == 1).alias("first_visits"),
            count_if(col("visit") == 2).alias("second_visits"),
        )
    )
    buyer_count = F.sum("first_visits")
    repeat_buyer_count = F.sum("second_visits")
    return (
        running_counts(gap_histogram_df, ["name"], "gap")
        .groupBy("name")
        .agg(
            buyer_count.alias("buyers"),
            repeat_buyer_count.alias("repeat_buyers"),
            (repeat_buyer_count / buyer_count).alias("repeat_rate"),
            median("gap").alias("median_gap_days"),
        )
    )
