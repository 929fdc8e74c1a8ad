"""Business queries over the tables in a data folder.

Relative time periods are based on ``as_of``, which defaults to the latest scan date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import brands, breakdowns, statuses
from tillroll.schema import REVIEW_OUTCOMES
from tillroll.sources.data_folder import read_tables


def top_brands_by_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by all-time receipt count."""
    return brands.top_brands_by_receipts(read_tables(spark, data_dir))


def monthly_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands ranked in the top ten by receipt count in each purchase month."""
    return brands.monthly_brand_ranking(read_tables(spark, data_dir))


def avg_spend_by_status(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = REVIEW_OUTCOMES
) -> DataFrame:
    """Return the average receipt total per status (accepted and rejected by default)."""
    return statuses.avg_spend_by_status(read_tables(spark, data_dir), wanted)


def items_by_status(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = REVIEW_OUTCOMES
) -> DataFrame:
    """Return the units purchased per status (accepted and rejected by default)."""
    return statuses.items_by_status(read_tables(spark, data_dir), wanted)


def top_brand_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top brand by all-time spend among known users."""
    return brands.top_brand_by_spend(read_tables(spark, data_dir))


def top_brand_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top brand by all-time receipt count among known users."""
    return brands.top_brand_by_transactions(read_tables(spark, data_dir))


def top_brands_current_month(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the top five brands by receipts scanned in the current month."""
    return brands.top_brands_current_month(read_tables(spark, data_dir), as_of)


def brand_month_over_month(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the current month's top five brands with their previous month's count and rank."""
    return brands.brand_month_over_month(read_tables(spark, data_dir), as_of)


def new_user_top_spend(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the top brand by spend among users who signed up in the last six months."""
    tables = brands.filter_new_users(read_tables(spark, data_dir), as_of)
    return brands.top_brand_by_spend(tables)


def new_user_top_transactions(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the top brand by receipt count among users who signed up in the last six months."""
    tables = brands.filter_new_users(read_tables(spark, data_dir), as_of)
    return brands.top_brand_by_transactions(tables)


def new_user_brands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new users' top brands by spend and by receipt count as of each month end."""
    return brands.new_user_brands_by_month(read_tables(spark, data_dir))


def monthly_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, spend, points, units and review time by scan month and status."""
    return statuses.monthly_status_summary(read_tables(spark, data_dir))


def brand_totals_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt count and spend per brand, ignoring case and trailing spaces in keys."""
    return breakdowns.normalized_brand_totals(read_tables(spark, data_dir))


def category_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and receipts by category, manufacturer and brand, counting each item once."""
    return breakdowns.category_spend_rollup(read_tables(spark, data_dir))


def state_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands per user state, with their share of its branded receipts."""
    return breakdowns.state_top_brands(read_tables(spark, data_dir))
