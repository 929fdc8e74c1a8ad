"""Incrementally load exports into an existing warehouse.

Each job commits all of its table changes and quarantine entries atomically. Jobs are idempotent:
an interrupted job can be rerun, and applying the same export again leaves the tables unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    lit,
    size,
    struct,
    when,
)

from tillroll.functions.scalars import scan_month
from tillroll.ingest import normalize, quarantine
from tillroll.ingest.quarantine import REJECTED_LINES
from tillroll.operators.joins import join_dimension
from tillroll.operators.ranking import keep_first, keep_last
from tillroll.schema import (
    BRANDS,
    RECEIPTS,
    SCAN_MONTH,
    PARTITIONED_TABLES,
    TABLES,
    UNPLACED_PARTITION,
    USERS,
    TableSpec,
)
from tillroll.sources.exports import Export, Exports
from tillroll.sources.scratch import Intermediates, materialize
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import PartitionedWrite, Warehouse

BRAND_CHANGES = "brand_changes"


class MergePlan(NamedTuple):
    """A pending merge of one export: the rows to write and the resulting changes."""

    writes: dict[str, DataFrame | PartitionedWrite]
    changes: DataFrame


def merge_exports(exports: Exports, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Merge any of the three exports in a single commit and return the changes for each."""
    planners = {
        "users": _plan_user_merge,
        "brands": _plan_brand_merge,
        "receipts": _plan_receipt_merge,
    }
    with Intermediates() as scratch:
        parsed = normalize.stage_exports(warehouse.spark, exports, scratch.table)
        plans = {
            source: planners[source](parsed[source], warehouse, scratch)
            for source in parsed
        }
        writes = {
            name: rows for plan in plans.values() for name, rows in plan.writes.items()
        }
        warehouse.replace({**writes, REJECTED_LINES: quarantine.build_entries(parsed)})
    return {source: plan.changes for source, plan in plans.items()}


def upsert_users(export: Export, warehouse: Warehouse) -> DataFrame:
    """Insert new users and overwrite existing rows. Return ``change_type`` per incoming user."""
    return merge_exports({"users": export}, warehouse)["users"]


def sync_brands(export: Export, warehouse: Warehouse) -> DataFrame:
    """Replace the brand catalog with a newer export and return the changed entries.

    The changes are also appended to ``brand_changes``, partitioned by release.
    """
    return merge_exports({"brands": export}, warehouse)["brands"]


def upsert_receipts(export: Export, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest version of each receipt. Return ``change_type`` per changed receipt."""
    return merge_exports({"receipts": export}, warehouse)["receipts"]


def append_new_receipts(export: Export, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each new receipt and its items. Return the appended headers.

    Existing files are not rewritten. Rejected lines are quarantined first, in a separate commit.
    """
    with Intermediates() as scratch:
        parsed = normalize.stage_export(
            warehouse.spark, "receipts", export, scratch.table
        )
        rejected = quarantine.build_entries({"receipts": parsed})
        if not rejected.rows.isEmpty():
            warehouse.replace({REJECTED_LINES: rejected})
        deduplicated = keep_first(receipt_versions(parsed), "receipt_id", "line_no")
        new_receipts = materialize(
            deduplicated.join(warehouse.read("receipts"), "receipt_id", "left_anti")
        )
    items = normalize.receipt_items(new_receipts, carry=[SCAN_MONTH])
    warehouse.append({"receipts": new_receipts, "items": items})
    return new_receipts.select(RECEIPTS.column_names)


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries added, removed or edited between two catalog snapshots."""
    changed_columns = _changed_columns(BRANDS)
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(size(changed_columns) > 0, "edited")
    )
    return (
        _join_old_and_new(old, new, BRANDS, "full")
        .withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .select(
            "brand_id",
            "change_type",
            when(
                col("change_type") == "edited", array_join(changed_columns, ",")
            ).alias("changed_columns"),
            col("old.name").alias("old_name"),
            col("new.name").alias("new_name"),
        )
    )


def receipt_versions(parsed_receipts: DataFrame) -> DataFrame:
    """Return the valid lines that have a receipt id, with their scan month added."""
    valid_lines = normalize.get_valid_lines(parsed_receipts)
    return valid_lines.dropna(subset="receipt_id").select("*", scan_month())


def distinct_values(df: DataFrame, column: str) -> set:
    """Collect a partition column's distinct values. The result is small: one per partition."""
    return {value for (value,) in df.select(column).distinct().collect()}


class ReceiptMerge:
    """An uncommitted merge of an export's receipt versions into a warehouse.

    The version with the latest ``modify_date`` is kept, with null treated as oldest. Ties are
    broken in favor of the export, then the later line. An upserted version replaces all of the
    receipt's stored items, even if it has no items itself.

    Only three columns of the stored receipts are scanned to identify the upserts. Only the scan
    month partitions that lose or gain rows are then read in full and rewritten. Tables not yet
    partitioned by scan month, such as adopted tables, are partitioned on their first merge.
    """

    def __init__(self, parsed: DataFrame, warehouse: Warehouse, scratch: Intermediates):
        self._warehouse = warehouse
        self._tables = warehouse.tables()
        self._is_split = all(map(warehouse.is_split, PARTITIONED_TABLES))
        version_order = struct("modify_date")
        latest = keep_last(
            receipt_versions(parsed), "receipt_id", struct(version_order, "line_no")
        )
        stored = self._tables.receipts.select(
            "receipt_id",
            version_order.alias("stored_age"),
            scan_month().alias("stored_month"),
        )
        self._winners = scratch.table(
            latest.join(stored, "receipt_id", "left").filter(
                col("stored_age").isNull() | (version_order >= col("stored_age"))
            )
        )
        self._old_months = distinct_values(self._winners, "stored_month") | {
            UNPLACED_PARTITION
        }

    def changes(self) -> DataFrame:
        change_type = when(col("stored_age").isNull(), "inserted").otherwise("updated")
        return self._winners.select("receipt_id", change_type.alias("change_type"))

    def arriving(self) -> Tables:
        """Return the receipt versions to upsert and their items."""
        items = normalize.receipt_items(self._winners, carry=[SCAN_MONTH])
        return self._tables.replacing(receipts=self._winners, items=items)

    def leaving(self) -> Tables:
        """Return the stored receipts and items that the upsert replaces."""
        return self._tables.replacing(
            **{
                name: self._stored(name, self._old_months, "left_semi")
                for name in PARTITIONED_TABLES
            }
        )

    def writes(self) -> dict[str, PartitionedWrite]:
        return {name: self._merged(name) for name in PARTITIONED_TABLES}

    def _merged(self, name: str) -> PartitionedWrite:
        incoming = self.arriving()[name].select(*TABLES[name].column_names, SCAN_MONTH)
        months = None
        if self._is_split:
            months = distinct_values(
                incoming.unionByName(self.leaving()[name]), SCAN_MONTH
            )
        return PartitionedWrite(
            incoming.unionByName(self._stored(name, months, "left_anti")),
            SCAN_MONTH,
            months,
        )

    def _stored(self, name: str, months: set[str] | None, how: str) -> DataFrame:
        """Semi- or anti-join the stored rows, with their scan month, to the upserted receipt ids.

        If the tables are partitioned, only the partitions in ``months`` are read.
        """
        if self._is_split:
            rows = source = self._warehouse.read_parts(name, months)
        else:
            rows = _with_scan_month(self._tables, name)
            source = self._tables[name]
        upserted_ids = self._winners.select("receipt_id")
        if name == "receipts":
            return rows.join(upserted_ids, "receipt_id", how)
        return join_dimension(
            rows, upserted_ids, "receipt_id", how, spread_by="item_id", keys_from=source
        )


def _with_scan_month(tables: Tables, name: str) -> DataFrame:
    if name == "receipts":
        return tables.receipts.select("*", scan_month())
    receipt_months = tables.receipts.select("receipt_id", scan_month())
    items_with_month = join_dimension(
        tables.items, receipt_months, "receipt_id", "left", spread_by="item_id"
    )
    return items_with_month.fillna(UNPLACED_PARTITION, SCAN_MONTH)


def _plan_receipt_merge(
    parsed: DataFrame, warehouse: Warehouse, scratch: Intermediates
) -> MergePlan:
    merge = ReceiptMerge(parsed, warehouse, scratch)
    return MergePlan(merge.writes(), materialize(merge.changes()))


def _plan_user_merge(
    parsed: DataFrame, warehouse: Warehouse, scratch: Intermediates
) -> MergePlan:
    stored = warehouse.read("users")
    incoming = scratch.table(_deduplicate_by_key(parsed, USERS))
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(size(_changed_columns(USERS)) > 0, "updated")
        .otherwise("unchanged")
    )
    changes = _join_old_and_new(stored, incoming, USERS, "right").select(
        "user_id", change_type.alias("change_type")
    )
    unmatched = stored.join(incoming, "user_id", "left_anti")
    return MergePlan({"users": unmatched.unionByName(incoming)}, materialize(changes))


def _plan_brand_merge(
    parsed: DataFrame, warehouse: Warehouse, scratch: Intermediates
) -> MergePlan:
    incoming = scratch.table(_deduplicate_by_key(parsed, BRANDS))
    changes = materialize(catalog_changes(warehouse.read("brands"), incoming))
    change_log = changes.withColumn("release", lit(warehouse.release() + 1))
    return MergePlan(
        {
            "brands": incoming,
            BRAND_CHANGES: PartitionedWrite(change_log, "release", only=()),
        },
        changes,
    )


def _deduplicate_by_key(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        normalize.deduplicate_by_key(parsed, spec)
        .dropna(subset=spec.key)
        .drop("line_no")
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` structs, null on an unmatched side."""
    row = struct(*spec.column_names)
    return old.select(spec.key, row.alias("old")).join(
        new.select(spec.key, row.alias("new")), spec.key, how
    )


def _changed_columns(spec: TableSpec) -> Column:
    old, new = col("old"), col("new")
    names = [when(~old[name].eqNullSafe(new[name]), name) for name in spec.column_names]
    return array_compact(array(*names))
