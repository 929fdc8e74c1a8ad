"""Data quality queries over the stored tables in a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.quality import checks, drift, duplicates, items, matching, receipts
from tillroll.schema import NOT_FOUND_MARKER
from tillroll.sources.data_folder import read_tables
from tillroll.sources.exports import read_archived_lines


def bad_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with a missing barcode, final price or quantity."""
    return items.bad_items(read_tables(spark, data_dir).items)


def bad_items_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items with a missing barcode, final price or quantity per receipt."""
    return items.bad_items_per_receipt(read_tables(spark, data_dir).items)


def item_not_found(
    spark: SparkSession, data_dir: str, marker: str = NOT_FOUND_MARKER
) -> DataFrame:
    """Count the items on each receipt that the scanner marked as not found."""
    return items.not_found_per_receipt(read_tables(spark, data_dir).items, marker)


def recover_missing_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing barcodes by majority vote of items with the same description."""
    return items.suggest_barcodes(read_tables(spark, data_dir).items)


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    factor: float = items.OUTLIER_FACTOR,
    min_prices: int = items.MIN_PRICES,
) -> DataFrame:
    """Find prices far from their barcode's median; one misread price can distort a spend ranking."""
    return items.price_outliers(read_tables(spark, data_dir).items, factor, min_prices)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each of the three report joins drops due to orphaned or null keys."""
    return matching.orphan_keys(read_tables(spark, data_dir))


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes with multiple catalog entries and the resulting overcounted spend."""
    return matching.shared_barcodes(read_tables(spark, data_dir))


def brand_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly item counts and spend that the reports can attribute to a brand."""
    return matching.brand_match_rate(read_tables(spark, data_dir))


def top_unmatched_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent unmatched barcodes, to prioritize catalog maintenance."""
    return matching.top_unmatched_barcodes(read_tables(spark, data_dir))


def match_misread_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog barcodes at edit distance 1 from unmatched item barcodes."""
    return matching.misread_barcodes(read_tables(spark, data_dir))


def export_drift_check(
    spark: SparkSession, data_dir: str, max_distance: float = drift.MAX_DISTANCE
) -> DataFrame:
    """Measure per-column distribution drift between the receipts export and the stored tables."""
    lines = read_archived_lines(spark, data_dir, "receipts")
    return drift.export_drift(read_tables(spark, data_dir), lines, max_distance)


def receipt_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each receipt's reported total and unit count with its line items."""
    return receipts.reconcile_totals(read_tables(spark, data_dir))


def receipt_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with out-of-order dates, which distort monthly metrics."""
    return receipts.date_violations(read_tables(spark, data_dir))


def duplicate_receipt_submissions(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = duplicates.MIN_FINGERPRINT_LINES,
) -> DataFrame:
    """Return receipts resubmitted under a new ID and the points awarded for them."""
    return duplicates.resubmissions(read_tables(spark, data_dir), min_lines)


def near_duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate receipt pairs, allowing for missing or misread line items."""
    return duplicates.near_duplicates(read_tables(spark, data_dir))


def receipt_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by submitting the same physical receipts."""
    return duplicates.sharing_rings(read_tables(spark, data_dir))


def run_named_checks(
    spark: SparkSession,
    data_dir: str,
    named_sql: Mapping[str, str] = checks.STANDARD_CHECKS,
) -> DataFrame:
    """Run named SQL checks and classify each outcome as ``has_rows``, ``empty`` or ``failed``."""
    tables = read_tables(spark, data_dir, as_found=True)
    return checks.run_checks(spark, checks.sql_checks(spark, tables, named_sql))
