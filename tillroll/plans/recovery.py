"""Recover quarantined lines that were rejected only for nonstandard id, date or amount formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.functions import json_values
from tillroll.ingest import mending, normalize
from tillroll.ingest.quarantine import EXPORT_COLUMN, REJECTED_LINES
from tillroll.operators.joins import union_all
from tillroll.schema import TABLES
from tillroll.session import run_in_parallel
from tillroll.sources.scratch import Intermediates
from tillroll.sources.warehouse import PartitionedWrite, Warehouse

REPAIRED_LINES = "mended_lines"

FIELDS = {
    "users": normalize.USER_FIELDS,
    "brands": normalize.BRAND_FIELDS,
    "receipts": normalize.RECEIPT_FIELDS,
}


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair lines where possible and return the outcome for every line ever quarantined.

    Repaired lines move from the quarantine to ``mended_lines``. Their typed rows are written to
    ``mended_users``, ``mended_brands``, ``mended_receipts`` and ``mended_items``, with their export
    and line number. Other lines remain quarantined. The replay is atomic and idempotent.
    """
    entries = warehouse.read(REJECTED_LINES)
    if REPAIRED_LINES in warehouse:
        entries = entries.union(
            warehouse.read(REPAIRED_LINES).select(entries.columns)
        ).distinct()

    with Intermediates() as scratch:

        def reparse(source: str) -> DataFrame:
            # The parsers treat ``line_no`` as an opaque passthrough, so pack the whole entry in it.
            source_entries = entries.filter(col("source") == source)
            lines = source_entries.select(struct("*").alias("line_no"), "line_text")
            return scratch.table(normalize.PARSERS[source](lines, mending.mend))

        parsed = run_in_parallel(warehouse.spark, reparse, FIELDS)
        repaired = {
            source: normalize.get_valid_lines(lines) for source, lines in parsed.items()
        }
        repaired_tables = {
            **repaired,
            "items": normalize.receipt_items(repaired["receipts"]),
        }
        unrecoverable = union_all(
            lines.filter(isnotnull("reason")).select("line_no.*")
            for lines in parsed.values()
        )
        warehouse.replace(
            {
                **{
                    f"mended_{name}": _flatten_line_position(df)
                    for name, df in repaired_tables.items()
                },
                REPAIRED_LINES: union_all(
                    _with_rejection_details(*item) for item in repaired.items()
                ),
                REJECTED_LINES: PartitionedWrite(unrecoverable, EXPORT_COLUMN),
            }
        )
    return _replay_outcomes(warehouse)


def _flatten_line_position(df: DataFrame) -> DataFrame:
    data_columns = df.drop("line_no", "listed_items").columns
    return df.select(f"line_no.{EXPORT_COLUMN}", "line_no.line_no", *data_columns)


def _with_rejection_details(source: str, lines: DataFrame) -> DataFrame:
    """Return each entry with its document id and the repaired value of the rejected field."""

    def get_repaired_value(
        conversion: json_values.Conversion, data_type: str
    ) -> Column:
        fields = [field for field in FIELDS[source] if field.conversion is conversion]
        values = [when(col("line_no.field") == f.key, col(f.column)) for f in fields]
        return coalesce(*values, lit(None).cast(data_type))

    items = (
        normalize.truncate_at_first_bad_item(col("listed_items"))
        if source == "receipts"
        else array()
    )
    return lines.select(
        "line_no.*",
        col(TABLES[source].key).alias("document_id"),
        get_repaired_value(json_values.UTC_DATE, "date").alias("date_value"),
        get_repaired_value(json_values.AMOUNT, "double").alias("amount_value"),
        coalesce(array_size(items), lit(0)).cast("bigint").alias("item_rows"),
    )


def _replay_outcomes(warehouse: Warehouse) -> DataFrame:
    repaired = warehouse.read(REPAIRED_LINES).withColumn("outcome", lit("mended"))
    rejected = warehouse.read(REJECTED_LINES).withColumn("outcome", lit("rejected"))
    return repaired.unionByName(rejected, allowMissingColumns=True).select(
        *("source", "line_no", "field", "outcome"),
        *("document_id", "date_value", "amount_value", "item_rows"),
    )
