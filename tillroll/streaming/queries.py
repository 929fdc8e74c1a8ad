"""Entry points that replay a data folder through each streaming job and return its final output.

Each job stores its landing folders, checkpoints and tables under ``target``, which defaults to a
new folder in the session's scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.data_folder import read_tables
from tillroll.sources.exports import read_archived_lines
from tillroll.sources.scratch import make_scratch_path
from tillroll.streaming import figures, loading
from tillroll.streaming.replay import (
    Feed,
    split_by_key_hash,
    split_by_line_order,
    replay,
)
from tillroll.streaming.sessions import ScanSessions


def stream_receipt_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest a stream of receipt lines exactly once and return the outcome of each line."""
    target = target or make_scratch_path(spark, "receipt-ingest")
    job = loading.ReceiptIngest(spark, target)
    lines = read_archived_lines(spark, data_dir, "receipts")
    replay(Feed(f"{target}/landing", split_by_line_order(lines), job.start))
    return job.outcomes()


def stream_user_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate a stream of users, keeping the first valid record for each."""
    target = target or make_scratch_path(spark, "user-dedup")
    job = loading.UserDedup(spark, target)
    lines = read_archived_lines(spark, data_dir, "users")
    replay(Feed(f"{target}/landing", split_by_line_order(lines), job.start))
    return job.users.read()


def stream_receipt_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each receipt, handling duplicate and out-of-order updates."""
    target = target or make_scratch_path(spark, "receipt-upsert")
    job = loading.ReceiptUpsert(spark, target)
    lines = read_archived_lines(spark, data_dir, "receipts")
    replay(Feed(f"{target}/landing", split_by_key_hash(lines, "line_no"), job.start))
    state_cols = ["status", "modify_date", "points_earned", "total_spent"]
    return job.receipts.read().select(
        "receipt_id", "line_no", *state_cols, "version_count"
    )


def stream_spend_by_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate spend and units by scan date and status from the receipt and item streams."""
    target = target or make_scratch_path(spark, "spend-by-status")
    job = figures.SpendByStatus(spark, target)
    tables = read_tables(spark, data_dir)
    replay(
        Feed(
            f"{target}/landing/items",
            split_by_key_hash(tables.items, "item_id"),
            job.start_items,
        ),
        Feed(
            f"{target}/landing/receipts",
            split_by_key_hash(tables.receipts, "receipt_id"),
            job.start,
        ),
    )
    return job.figures()


def stream_monthly_brand_ranking(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the monthly brand ranking from a stream of items."""
    target = target or make_scratch_path(spark, "brand-ranking")
    tables = read_tables(spark, data_dir)
    job = figures.MonthlyBrandRanking(spark, target, tables)
    replay(
        Feed(f"{target}/landing", split_by_key_hash(tables.items, "item_id"), job.start)
    )
    return job.ranking.read()


def stream_daily_item_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_missing_share: float = figures.MAX_MISSING_RATIO,
) -> DataFrame:
    """Compute daily item quality metrics and flag dates above the missing-barcode threshold."""
    target = target or make_scratch_path(spark, "item-quality")
    job = figures.DailyItemQuality(spark, target, max_missing_share)
    lines = read_archived_lines(spark, data_dir, "receipts")
    replay(Feed(f"{target}/landing", split_by_line_order(lines), job.start))
    return job.days.read()


def stream_scan_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize a stream of receipt scans by user to identify bursts of activity."""
    target = target or make_scratch_path(spark, "scan-sessions")
    job = ScanSessions(spark, target)
    lines = read_archived_lines(spark, data_dir, "receipts")
    replay(Feed(f"{target}/landing", split_by_line_order(lines), job.start))
    return job.sessions.read()
