"""Receipt history (SCD Type 2): values that loads and merges overwrite, with validity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    upper,
)

from tillroll.functions.scalars import scan_month
from tillroll.ingest import normalize, quarantine
from tillroll.operators.ranking import keep_last
from tillroll.plans.incremental import distinct_values, receipt_versions
from tillroll.schema import SCAN_MONTH
from tillroll.sources.exports import Export
from tillroll.sources.scratch import Intermediates
from tillroll.sources.warehouse import PartitionedWrite, Warehouse

# A late-arriving version can split a period, so versions are stored alongside the derived periods.
VERSIONS = "receipt_versions"
HISTORY = "receipt_history"

TRACKED_COLUMNS = ("status", "points_earned", "total_spent")


def record_history(export: Export, warehouse: Warehouse) -> None:
    """Add an export's versions to the history, seeding it from the stored receipts on first run.

    Versions are deduplicated by receipt and ``modify_date``, with null treated as earliest. The
    export takes precedence over a recorded version, and later lines over earlier ones. A receipt
    stays in the scan month partition where it was first recorded, and only the partitions affected
    by the export are rewritten.
    """
    if VERSIONS not in warehouse:
        initial_versions = _select_tracked_columns(
            warehouse.read("receipts").select("*", scan_month())
        )
        warehouse.replace(_plan_writes(initial_versions, months=None))
    with Intermediates() as scratch:
        parsed = normalize.stage_export(
            warehouse.spark, "receipts", export, scratch.table
        )
        version_key = ["receipt_id", "modify_date"]
        headers = receipt_versions(parsed).drop("listed_items")
        incoming = _select_tracked_columns(keep_last(headers, version_key, "line_no"))
        stored_months = (
            warehouse.read(HISTORY)
            .filter("is_current")
            .select("receipt_id", SCAN_MONTH)
        )
        partition_month = coalesce(
            "home", F.min(SCAN_MONTH).over(Window.partitionBy("receipt_id"))
        )
        incoming = scratch.table(
            incoming.join(
                stored_months.toDF("receipt_id", "home"), "receipt_id", "left"
            )
            .withColumn(SCAN_MONTH, partition_month)
            .drop("home")
        )
        months = distinct_values(incoming, SCAN_MONTH)
        recorded = warehouse.read_parts(VERSIONS, months).withColumn(
            "is_new", lit(False)
        )
        combined = recorded.unionByName(incoming.withColumn("is_new", lit(True)))
        versions = scratch.table(
            keep_last(combined, version_key, "is_new").drop("is_new")
        )
        rejected = quarantine.build_entries({"receipts": parsed})
        warehouse.replace(
            {**_plan_writes(versions, months), quarantine.REJECTED_LINES: rejected}
        )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same tracked values into one validity period.

    Assumes at most one version per receipt per day.
    """
    by_date = Window.partitionBy("receipt_id").orderBy("modify_date")
    values = struct(*TRACKED_COLUMNS)
    flagged = versions.withColumn("same", values.eqNullSafe(lag(values).over(by_date)))
    valid_to = lead("modify_date").over(by_date)
    return flagged.filter(~col("same")).select(
        "receipt_id",
        row_number().over(by_date).alias("period_no"),
        *TRACKED_COLUMNS,
        col("modify_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        SCAN_MONTH,
    )


def _select_tracked_columns(receipts: DataFrame) -> DataFrame:
    normalized = receipts.withColumn("status", upper("status"))
    return normalized.select("receipt_id", "modify_date", *TRACKED_COLUMNS, SCAN_MONTH)


def _plan_writes(
    versions: DataFrame, months: set[str] | None
) -> dict[str, PartitionedWrite]:
    return {
        VERSIONS: PartitionedWrite(versions, SCAN_MONTH, only=months),
        HISTORY: PartitionedWrite(
            build_validity_periods(versions), SCAN_MONTH, only=months
        ),
    }
