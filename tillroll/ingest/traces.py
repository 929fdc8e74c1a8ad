"""Lineage queries that pair raw and converted values to trace stored data to its source line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from tillroll.functions import json_values
from tillroll.ingest import audits, normalize
from tillroll.ingest.documents import build_object_schema, parse_documents
from tillroll.ingest.normalize import ITEM_LIST_KEY, Field
from tillroll.operators.joins import union_all
from tillroll.schema import RECEIPTS
from tillroll.session import run_in_parallel
from tillroll.sources.exports import (
    read_archived_exports,
    read_archived_lines,
    read_json_lines,
    restore_exports,
)
from tillroll.sources.scratch import make_scratch_path


def export_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number, JSON type (null if malformed) and length of each export line."""
    paths = restore_exports(spark, data_dir, make_scratch_path(spark, "exports"))

    def describe_lines(lines: DataFrame) -> DataFrame:
        return parse_documents(lines, "variant").select(
            "line_no",
            json_values.json_type(col("document")).alias("json_type"),
            length("line_text").alias("line_length"),
        )

    exports = run_in_parallel(
        spark, lambda name: read_json_lines(spark, paths[name], describe_lines), paths
    )
    return union_all(
        lines.select(lit(source).alias("source"), "*")
        for source, lines in exports.items()
    )


def absent_key_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by source and by which expected keys are missing."""
    return (
        audits.count_missing_key_patterns(read_archived_exports(spark, data_dir))
        .groupBy("source", array_join("absent_keys", ",").alias("absent_keys"))
        .agg(F.sum("document_count").alias("document_count"))
    )


def first_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid line for each receipt ID, with all parsed columns."""
    lines = read_archived_lines(spark, data_dir, "receipts")
    return normalize.deduplicate_by_key(normalize.parse_receipts(lines), RECEIPTS)


def item_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source line number and array position of each item ID."""
    parsed = normalize.parse_receipts(read_archived_lines(spark, data_dir, "receipts"))
    items = normalize.receipt_items(
        normalize.get_valid_lines(parsed), on_bad_item="skip"
    )
    return items.select("item_id", "receipt_id", "line_no", "pos")


def unwrapped_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract document IDs and, for brands, manufacturer (CPG) IDs from their JSON wrappers."""
    return union_all(
        _parse_line_documents(lines, build_object_schema("_id", "cpg"))
        .filter(isnotnull("document"))
        .select(
            lit(source).alias("source"),
            "line_no",
            json_values.OBJECT_ID.apply(col("document._id")).alias("document_id"),
            json_values.REFERENCE_ID.apply(col("document.cpg")).alias("cpg_id"),
        )
        for source, lines in read_archived_exports(spark, data_dir).items()
    )


def converted_receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw receipt timestamp with its UTC date."""
    lines = read_archived_lines(spark, data_dir, "receipts")
    documents = _parse_line_documents(lines, normalize.RECEIPT_JSON_SCHEMA)
    return trace_fields(documents, normalize.RECEIPT_FIELDS, json_values.UTC_DATE)


def converted_receipt_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's raw total and points with their numeric values."""
    lines = read_archived_lines(spark, data_dir, "receipts")
    documents = _parse_line_documents(lines, normalize.RECEIPT_JSON_SCHEMA)
    return trace_fields(documents, normalize.RECEIPT_FIELDS, json_values.AMOUNT)


def converted_item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw quantity with its integer value."""
    documents = _explode_item_documents(
        read_archived_lines(spark, data_dir, "receipts")
    )
    return trace_fields(documents, normalize.ITEM_FIELDS, json_values.QUANTITY)


def defaulted_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested item prices that default to 0 because their key is missing."""
    price_fields = [
        field
        for field in normalize.ITEM_FIELDS
        if field.conversion is json_values.AMOUNT
    ]

    def get_missing_keys(item: Column) -> Column:
        return array_compact(
            array(*(when(item[p.key].isNull(), p.key) for p in price_fields))
        )

    missing_keys = transform(col("document")[ITEM_LIST_KEY], get_missing_keys)
    lines = read_archived_lines(spark, data_dir, "receipts")
    valid_lines = normalize.get_valid_lines(
        normalize.parse_receipts(lines, more=[missing_keys.alias("absent")])
    )
    value = coalesce(
        *(when(col("field") == p.key, col(p.column)) for p in price_fields)
    )
    return (
        normalize.receipt_items(valid_lines, carry=["absent"])
        .withColumn("field", explode(get("absent", "pos")))
        .select("line_no", "pos", "field", value.alias("value"))
    )


def trace_fields(
    documents: DataFrame, fields: Sequence[Field], conversion: json_values.Conversion
) -> DataFrame:
    """Return one row per document for each field that uses ``conversion``.

    ``written`` is the raw JSON value, or null if the key is missing; ``value`` is the converted
    value; ``failed`` indicates whether ingestion rejects it.
    """

    def build_trace(field: Field) -> Column:
        raw_value = col("document")[field.key]
        parsed_value = conversion.read(raw_value)
        return struct(
            lit(field.key).alias("field"),
            to_json(raw_value).alias("written"),
            conversion.value(parsed_value).alias("value"),
            conversion.failed(parsed_value).alias("failed"),
        )

    traces = [build_trace(field) for field in fields if field.conversion is conversion]
    non_null_documents = documents.filter(col("document").isNotNull())
    return non_null_documents.select("*", inline(array(*traces))).drop("document")


def _parse_line_documents(lines: DataFrame, schema: str) -> DataFrame:
    return parse_documents(lines, schema).select("line_no", "document")


def _explode_item_documents(lines: DataFrame) -> DataFrame:
    receipts = parse_documents(lines, normalize.RECEIPT_JSON_SCHEMA)
    items = posexplode(col("document")[ITEM_LIST_KEY]).alias("pos", "document")
    return receipts.select("line_no", items)
