"""Queries over the archived exports in a data directory.

Queries that accept ``target`` write their side outputs there, defaulting to the session's scratch
directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.ingest import audits, normalize, quarantine
from tillroll.ingest.quarantine import REJECTED_LINES
from tillroll.schema import BRANDS, USERS
from tillroll.sources.exports import read_archived_exports, read_archived_lines
from tillroll.sources.scratch import materialize, make_scratch_path
from tillroll.sources.warehouse import Warehouse


def normalize_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each user's first valid document as a typed row. Quarantine invalid lines."""
    parsed = _parse_and_quarantine(spark, data_dir, "users", target)
    return normalize.deduplicate_by_key(parsed, USERS).drop("line_no")


def normalize_brands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each brand's first valid document as a typed row. Quarantine invalid lines."""
    parsed = _parse_and_quarantine(spark, data_dir, "brands", target)
    return normalize.deduplicate_by_key(parsed, BRANDS).drop("line_no")


def normalize_receipts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return a typed header per valid receipt line, keeping duplicates. Quarantine invalid lines."""
    parsed = _parse_and_quarantine(spark, data_dir, "receipts", target)
    return normalize.extract_receipt_headers(normalize.get_valid_lines(parsed))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid receipt line into typed item rows, stopping at its first invalid item."""
    parsed = normalize.parse_receipts(read_archived_lines(spark, data_dir, "receipts"))
    return normalize.receipt_items(normalize.get_valid_lines(parsed))


def reject_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return lines that fail conversion so they can be fixed upstream."""
    warehouse = _open_quarantine(spark, target)
    quarantine.quarantine_rejected_lines(
        read_archived_exports(spark, data_dir), warehouse
    )
    return warehouse.read(REJECTED_LINES).drop(quarantine.EXPORT_COLUMN)


def profile_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and null values for each ingested field, before defaults are applied."""
    return audits.count_missing_fields(read_archived_exports(spark, data_dir))


def profile_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of each field to detect mixed types and unknown keys."""
    return audits.count_field_types(read_archived_exports(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that repeat within an export, as exact duplicates or conflicting versions."""
    return audits.find_duplicate_documents(read_archived_exports(spark, data_dir))


def lost_items_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Summarize items lost by stopping at a receipt's first invalid item; save recoverable ones."""
    bad_item_lines = materialize(
        audits.find_lines_with_bad_items(
            read_archived_lines(spark, data_dir, "receipts")
        )
    )
    warehouse = Warehouse(spark, target or make_scratch_path(spark, "lost-items"))
    warehouse.replace(
        {"recoverable_items": audits.find_recoverable_items(bad_item_lines)}
    )
    return audits.summarize_item_losses(bad_item_lines)


def _open_quarantine(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or make_scratch_path(spark, "quarantine"))


def _parse_and_quarantine(
    spark: SparkSession, data_dir: str, source: str, target: str | None
) -> DataFrame:
    parsed = normalize.stage_export(
        spark, source, read_archived_lines(spark, data_dir, source)
    )
    _open_quarantine(spark, target).replace(
        {REJECTED_LINES: quarantine.build_entries({source: parsed})}
    )
    return parsed
