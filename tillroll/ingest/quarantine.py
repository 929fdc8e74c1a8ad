"""The quarantine table of rejected lines, with one partition per ingested export."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat, lit, xxhash64

from tillroll.ingest import normalize
from tillroll.operators.joins import union_all
from tillroll.sources.exports import Exports
from tillroll.sources.scratch import Intermediates
from tillroll.sources.warehouse import PartitionedWrite, Warehouse

REJECTED_LINES = "rejected_lines"
EXPORT_COLUMN = "export"


def build_entries(parsed_exports: Mapping[str, DataFrame]) -> PartitionedWrite:
    """Build a partitioned write that quarantines the rejected lines of staged exports.

    Exports are identified by content hash, so re-ingesting one overwrites only its own partition.
    """
    rejected_df = union_all(
        normalize.get_rejected_lines({source: parsed_df}).withColumn(
            EXPORT_COLUMN, _compute_export_id(source, parsed_df)
        )
        for source, parsed_df in parsed_exports.items()
    )
    return PartitionedWrite(rejected_df, EXPORT_COLUMN, only=())


def quarantine_rejected_lines(exports: Exports, warehouse: Warehouse) -> None:
    """Write the rejected lines of ``exports`` to the warehouse without loading the valid lines."""
    with Intermediates() as scratch:
        parsed_exports = normalize.stage_exports(
            warehouse.spark, exports, lambda df: scratch.table(df.drop("listed_items"))
        )
        warehouse.replace({REJECTED_LINES: build_entries(parsed_exports)})


def _compute_export_id(source: str, parsed_df: DataFrame) -> Column:
    content_hash = F.hex(bit_xor(xxhash64("*")))
    return (
        parsed_df.drop("listed_items")
        .select(concat(lit(f"{source}-"), content_hash))
        .scalar()
    )
