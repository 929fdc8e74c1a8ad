"""Job entry points. Each runs on a data folder and returns the control totals for its run.

The data folder is never modified. Jobs write under ``target``, which defaults to a new folder in
the session's scratch space. Jobs that modify existing tables use a warehouse at that location,
seeding any missing tables from the data folder.
"""

import logging
from collections.abc import Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.functions.scalars import month_label, sum_or_zero
from tillroll.ingest import normalize, quarantine
from tillroll.operators.joins import join_on_groups, union_all
from tillroll.plans import (
    erasure,
    history,
    incremental,
    marts,
    recovery,
    report,
    validation,
)
from tillroll.quality import checks
from tillroll.reports.purchases import aggregate_units_per_receipt
from tillroll.schema import RECEIPTS, SCAN_MONTH, TABLES
from tillroll.session import create_small_dataframe
from tillroll.sources.catalog import trial_database
from tillroll.sources.data_folder import read_tables, list_table_folders
from tillroll.sources.exports import (
    read_archived_exports,
    read_archived_lines,
    restore_exports,
)
from tillroll.sources.scratch import (
    Intermediates,
    make_scratch_path,
    create_temporary_folder,
)
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stakeholder_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Answer the six business questions from the stored tables and write a text report."""
    folder = target or make_scratch_path(spark, "report")
    return report.write_report(read_tables(spark, data_dir), folder)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the text report in display order."""
    return report.report_lines(report.answer_questions(read_tables(spark, data_dir)))


def merge_exports_and_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all three exports in a single commit and return a diff of the findings and answers."""
    warehouse = _seed_warehouse(spark, data_dir, target, *TABLES)
    return report.merge_and_report(read_archived_exports(spark, data_dir), warehouse)


def warehouse_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate that the tables have their required columns and write each report's rows."""
    tables = read_tables(spark, data_dir, as_found=True)
    return validation.validate(
        spark, tables, target or make_scratch_path(spark, "validation")
    )


def validate_report_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each report query in full and return its row count or failure reason."""
    tables = read_tables(spark, data_dir, as_found=True)
    return checks.run_checks(spark, validation.report_checks(tables))


def write_check_rows(
    spark: SparkSession,
    data_dir: str,
    named_sql: Mapping[str, str] = checks.STANDARD_CHECKS,
    target: str | None = None,
) -> DataFrame:
    """Write the full results of every named check and report query, then read and list them."""
    tables = read_tables(spark, data_dir, as_found=True)
    target = target or make_scratch_path(spark, "findings")
    all_checks = {
        **validation.report_checks(tables),
        **checks.sql_checks(spark, tables, named_sql),
    }
    checks.run_checks(spark, all_checks, target)
    return validation.list_findings(spark, checks.read_findings(spark, target))


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each required column exists and how many rows have a value in it."""
    return validation.check_column_contents(
        spark, read_tables(spark, data_dir, as_found=True)
    )


def scan_catalog_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the receipt files through a catalog table, as an external tool would."""
    with trial_database(spark) as database:
        database.attach(RECEIPTS, list_table_folders(spark, data_dir, "receipts"))
        return database.read("receipts")


def append_new_receipts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the export's new receipts and their items, and return totals by scan month."""
    warehouse = _seed_warehouse(spark, data_dir, target, "receipts", "items")
    lines = read_archived_lines(spark, data_dir, "receipts")
    appended = incremental.append_new_receipts(lines, warehouse)
    return (
        _receipts_with_item_totals(warehouse.tables())
        .join(
            appended.select("receipt_id", lit(True).alias("added")),
            "receipt_id",
            "left",
        )
        .groupBy(month_label("scanned_date").alias("scan_month"))
        .agg(
            count("*").alias("receipt_count"),
            count("added").alias("appended_receipts"),
            sum_or_zero("item_rows").alias("item_rows"),
        )
    )


def upsert_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the users export and return all users with their ``change_type``."""
    warehouse = _seed_warehouse(spark, data_dir, target, "users")
    changes = incremental.upsert_users(
        read_archived_lines(spark, data_dir, "users"), warehouse
    )
    return (
        warehouse.read("users")
        .join(changes, "user_id", "left")
        .fillna("kept", "change_type")
    )


def upsert_receipts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge late-arriving and duplicate versions. Return all receipts with ``change_type``."""
    warehouse = _seed_warehouse(spark, data_dir, target, "receipts", "items")
    lines = read_archived_lines(spark, data_dir, "receipts")
    changes = incremental.upsert_receipts(lines, warehouse)
    return (
        _receipts_with_item_totals(warehouse.tables())
        .join(changes, "receipt_id", "left")
        .select(
            "receipt_id",
            coalesce("change_type", lit("kept")).alias("change_type"),
            "status",
            "modify_date",
            "total_spent",
            "item_rows",
            col("units").alias("total_quantity"),
        )
    )


def sync_brand_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the stored brand catalog with the export and return the changed entries."""
    warehouse = _seed_warehouse(spark, data_dir, target, "brands")
    return incremental.sync_brands(
        read_archived_lines(spark, data_dir, "brands"), warehouse
    )


def refresh_monthly_brand_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly brand counts, apply late receipt versions and return the old and new counts."""
    warehouse = _seed_warehouse(spark, data_dir, target, "receipts", "items", "brands")
    marts.ensure_brand_counts(warehouse)
    before = warehouse.read(marts.BRAND_COUNTS).withColumnRenamed(
        "receipt_count", "count_before"
    )
    marts.upsert_receipts_and_counts(
        read_archived_lines(spark, data_dir, "receipts"), warehouse
    )
    after = warehouse.read(marts.BRAND_COUNTS).withColumnRenamed(
        "receipt_count", "count_after"
    )
    return join_on_groups(before, after, ["month", "brand_name"], "full").fillna(0)


def purchase_fact_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and read back a denormalized purchase table with receipt, brand and user columns."""
    warehouse = _warehouse(spark, target)
    marts.write_purchase_facts(read_tables(spark, data_dir), warehouse)
    return warehouse.read(marts.PURCHASE_FACTS)


def replay_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recover lines rejected only for nonstandard id, date, amount or null formats."""
    warehouse = _warehouse(spark, target)
    if quarantine.REJECTED_LINES not in warehouse:
        quarantine.quarantine_rejected_lines(
            read_archived_exports(spark, data_dir), warehouse
        )
    return recovery.replay_quarantine(warehouse)


def receipt_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record the history of each receipt's status, points and total, with validity periods."""
    warehouse = _seed_warehouse(spark, data_dir, target, "receipts")
    history.record_history(read_archived_lines(spark, data_dir, "receipts"), warehouse)
    return warehouse.read(history.HISTORY).drop(SCAN_MONTH)


def erase_users(
    spark: SparkSession,
    data_dir: str,
    user_ids: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Erase users (inactive users by default) from tables and exports, and return row counts."""
    if user_ids is None:
        user_ids = (
            read_tables(spark, data_dir).users.filter(~col("active")).select("user_id")
        )
    return erasure.erase_users(
        spark, data_dir, user_ids, target or make_scratch_path(spark, "erased")
    )


def _warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or make_scratch_path(spark, "warehouse"))


def _seed_warehouse(
    spark: SparkSession, data_dir: str, target: str | None, *names: str
) -> Warehouse:
    warehouse = _warehouse(spark, target)
    missing_tables = [name for name in names if name not in warehouse]
    if missing_tables:
        warehouse.adopt(
            {name: list_table_folders(spark, data_dir, name) for name in missing_tables}
        )
    return warehouse


def _row_counts(tables: Tables) -> DataFrame:
    return union_all(
        tables[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in TABLES
    )


def _receipts_with_item_totals(tables: Tables) -> DataFrame:
    totals = aggregate_units_per_receipt(tables.items)
    return tables.receipts.join(totals, "receipt_id", "left").fillna(
        0, ["item_rows", "units"]
    )
