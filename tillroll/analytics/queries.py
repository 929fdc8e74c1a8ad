"""Analytics queries over the tables stored in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets, identities, prices, sketches, users
from tillroll.sources.data_folder import read_tables
from tillroll.sources.scratch import make_scratch_path
from tillroll.sources.warehouse import Warehouse


def user_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's points per award date, with a running total."""
    return users.build_points_ledger(read_tables(spark, data_dir).receipts)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each signup cohort, based on receipt scans."""
    return users.compute_cohort_retention(read_tables(spark, data_dir))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return users.compute_rfm_scores(read_tables(spark, data_dir).receipts)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each scan date."""
    return users.count_rolling_active_users(read_tables(spark, data_dir).receipts)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly matched-product price index per category, unweighted by demand."""
    return prices.compute_category_price_index(read_tables(spark, data_dir))


def brand_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and the median days between purchases for each brand."""
    return baskets.summarize_repeat_buyers(read_tables(spark, data_dir))


def brand_pair_affinity(
    spark: SparkSession, data_dir: str, min_receipts: int = baskets.MIN_PAIR_RECEIPTS
) -> DataFrame:
    """Return co-purchased brand pairs with their lift."""
    return baskets.compute_pair_affinity(read_tables(spark, data_dir), min_receipts)


def brand_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's PageRank centrality in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(read_tables(spark, data_dir))


def frequent_brand_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = baskets.MIN_SET_SUPPORT,
    min_receipts: int = baskets.MIN_SET_RECEIPTS,
) -> DataFrame:
    """Find all frequent itemsets of two or more brands bought on the same receipt."""
    return baskets.find_frequent_itemsets(
        read_tables(spark, data_dir), min_support, min_receipts
    )


def brand_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog entries by shared barcode or brand code to find possible duplicate brands."""
    return identities.cluster_brand_identities(read_tables(spark, data_dir).brands)


def approx_brand_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store HLL sketches and estimate distinct receipts and buyers per brand, monthly and overall."""
    warehouse = Warehouse(spark, target or make_scratch_path(spark, "reach"))
    warehouse.replace(
        {"brand_reach": sketches.build_reach_sketches(read_tables(spark, data_dir))}
    )
    return sketches.estimate_reach(warehouse.read("brand_reach"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate receipt total percentiles per status, since a few misread totals skew the mean."""
    return sketches.estimate_spend_quantiles(read_tables(spark, data_dir).receipts)


def approx_frequent_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent item barcodes to detect catch-all codes and hot join keys."""
    return sketches.find_frequent_barcodes(read_tables(spark, data_dir).items)
