"""Profile the raw exports before the load applies defaults and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    is_variant_null,
    lit,
    map_keys,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from tillroll.functions import json_values
from tillroll.ingest import normalize
from tillroll.ingest.documents import (
    evaluate_once,
    build_object_schema,
    parse_documents,
)
from tillroll.ingest.normalize import ITEM_LIST_KEY, get_field_keys
from tillroll.operators.joins import union_all
from tillroll.session import create_small_dataframe
from tillroll.sources.exports import Exports

GENERIC_OBJECT_SCHEMA = "map<string, variant>"

# The top-level keys that the load reads from each document type.
LOADED_KEYS = {
    "users": get_field_keys(normalize.USER_FIELDS),
    "brands": get_field_keys(normalize.BRAND_FIELDS),
    "receipts": [*get_field_keys(normalize.RECEIPT_FIELDS), ITEM_LIST_KEY],
    "items": get_field_keys(normalize.ITEM_FIELDS),
}


def parse_all_documents(exports: Exports) -> DataFrame:
    """Return ``(source, document)`` per JSON object, even if rejected. Items get their own source."""
    return union_all(
        _parse_source_documents(source, lines) for source, lines in exports.items()
    )


def count_field_types(exports: Exports) -> DataFrame:
    """Count values by top-level key and JSON type, including keys that the load ignores."""
    fields_df = parse_all_documents(exports).select(
        "source", explode("document").alias("field", "value")
    )
    json_type = json_values.json_type(col("value")).alias("json_type")
    return fields_df.groupBy("source", "field", json_type).agg(
        count("*").alias("value_count")
    )


def count_missing_key_patterns(exports: Exports) -> DataFrame:
    """Count documents by which of the loaded keys are absent and which are null.

    Keys that are missing together usually point to a specific app version or review step.
    """
    document = col("document")
    expected_keys = coalesce(
        *(
            when(col("source") == source, lit(keys))
            for source, keys in LOADED_KEYS.items()
        )
    )
    absent_keys = array_except(expected_keys, map_keys(document))
    null_keys = F.filter(expected_keys, lambda key: is_variant_null(document[key]))
    return (
        parse_all_documents(exports)
        .groupBy(
            "source", absent_keys.alias("absent_keys"), null_keys.alias("null_keys")
        )
        .agg(count("*").alias("document_count"))
    )


def count_missing_fields(exports: Exports) -> DataFrame:
    """Count the documents in which each loaded key is absent or null."""
    patterns_df = count_missing_key_patterns(exports)
    fields_df = create_small_dataframe(
        patterns_df.sparkSession,
        [(source, key) for source, keys in LOADED_KEYS.items() for key in keys],
        "source string, field string",
    )

    def count_documents_where(condition: Column) -> Column:
        return F.sum(when(condition, col("document_count")).otherwise(0))

    return (
        fields_df.join(patterns_df, "source", "left")
        .groupBy("source", "field")
        .agg(
            count_documents_where(array_contains("absent_keys", col("field"))).alias(
                "absent_count"
            ),
            count_documents_where(array_contains("null_keys", col("field"))).alias(
                "null_count"
            ),
            count_documents_where(col("document_count").isNotNull()).alias("row_count"),
        )
    )


def find_duplicate_documents(exports: Exports) -> DataFrame:
    """Find duplicate ids in each export and count their distinct versions.

    One version means the lines are exact duplicates; more mean the load had to resolve a conflict.
    Lines are compared by SHA-256 digest to avoid shuffling their full text.
    """
    document_id = json_values.string_or_null(
        json_values.get_variant_field(col("document._id"), "$oid")
    )
    digests_df = union_all(
        parse_documents(lines, build_object_schema("_id")).select(
            lit(source).alias("source"),
            document_id.alias("document_id"),
            unhex(sha2("line_text", 256)).alias("digest"),
            "line_no",
        )
        for source, lines in exports.items()
    )
    return (
        digests_df.filter(col("document_id").isNotNull())
        .groupBy("source", "document_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("digest").alias("version_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(col("line_count") > 1)
    )


def find_lines_with_bad_items(lines: DataFrame) -> DataFrame:
    """Return valid receipt lines that contain an invalid item, with the item count before it."""
    receipts_df = normalize.get_valid_lines(normalize.parse_receipts(lines))
    items = col("listed_items")
    return (
        receipts_df.select("line_no", "receipt_id", "listed_items")
        .withColumn(
            "kept_items",
            evaluate_once(size(normalize.truncate_at_first_bad_item(items))),
        )
        .filter(col("kept_items") < size(items))
    )


def find_recoverable_items(bad_item_lines_df: DataFrame) -> DataFrame:
    """Return valid items that the load drops only because they follow an invalid item."""
    items_df = normalize.receipt_items(
        bad_item_lines_df, on_bad_item="skip", carry=["kept_items"]
    )
    return items_df.filter(col("pos") > col("kept_items")).drop("kept_items")


def summarize_item_losses(bad_item_lines_df: DataFrame) -> DataFrame:
    """Count kept, invalid and recoverable items per line, and sum the recoverable spend."""
    item_count = size("listed_items")
    dropped_items = F.slice("listed_items", col("kept_items") + 1, item_count)
    recoverable_items = array_compact(dropped_items)
    recoverable_spend = aggregate(
        recoverable_items,
        lit(0.0),
        lambda total, item: total + item["final_price"] * item["quantity_purchased"],
    )
    return bad_item_lines_df.select(
        "line_no",
        "receipt_id",
        item_count.alias("listed_items"),
        "kept_items",
        (size(dropped_items) - size(recoverable_items)).alias("bad_items"),
        size(recoverable_items).alias("recoverable_items"),
        recoverable_spend.alias("recoverable_spend"),
    )


def _parse_source_documents(source: str, lines: DataFrame) -> DataFrame:
    def tag_with_source(source_name: str, document: Column) -> Column:
        return struct(lit(source_name).alias("source"), document.alias("document"))

    document = col("document")
    documents = array(tag_with_source(source, document))
    if source == "receipts":
        items = json_values.try_cast_variant(
            document[ITEM_LIST_KEY], f"array<{GENERIC_OBJECT_SCHEMA}>"
        )
        with_items = concat(
            documents, transform(items, lambda item: tag_with_source("items", item))
        )
        documents = coalesce(with_items, documents)
    return (
        parse_documents(lines, GENERIC_OBJECT_SCHEMA)
        .select(inline(documents))
        .filter(document.isNotNull())
    )
