"""Flatten user, brand and receipt documents into rows for the four tables.

``parse_*`` returns one row per line, with its typed columns or a rejection reason. The other
functions select rows from that result. These transformations also support streaming DataFrames,
except for ``deduplicate_by_key``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tillroll.functions import json_values
from tillroll.functions.scalars import item_id
from tillroll.ingest.documents import (
    evaluate_once,
    build_object_schema,
    parse_documents,
)
from tillroll.operators.joins import union_all
from tillroll.operators.ranking import keep_first
from tillroll.schema import BRANDS, ITEMS, RECEIPTS, USERS, TableSpec
from tillroll.session import run_in_parallel
from tillroll.sources.exports import Export, Exports, Transform, read_json_lines
from tillroll.sources.scratch import materialize

OnBadItem = Literal["truncate", "skip"]


class Field(NamedTuple):
    """A mapping from a JSON key to a target column, with the conversion to apply."""

    key: str
    column: str
    conversion: json_values.Conversion


# Returns a repaired value that replaces a document's member before conversion.
RepairFn = Callable[[Field, Column], Column]

# Order matters: if a line has several invalid fields, the first one listed is reported.
USER_FIELDS = (
    Field("_id", "user_id", json_values.OBJECT_ID),
    Field("state", "state", json_values.TEXT),
    Field("role", "role", json_values.UPPER_TEXT),
    Field("createdDate", "created_date", json_values.UTC_DATE),
    Field("lastLogin", "last_login", json_values.UTC_DATE),
    Field("active", "active", json_values.FLAG),
)
BRAND_FIELDS = (
    Field("_id", "brand_id", json_values.OBJECT_ID),
    Field("barcode", "barcode", json_values.TEXT),
    Field("brandCode", "brand_code", json_values.TEXT),
    Field("category", "category", json_values.TEXT),
    Field("categoryCode", "category_code", json_values.TEXT),
    Field("cpg", "cpg_id", json_values.REFERENCE_ID),
    Field("topBrand", "top_brand", json_values.FLAG),
    Field("name", "name", json_values.TEXT),
)
RECEIPT_FIELDS = (
    Field("_id", "receipt_id", json_values.REQUIRED_OBJECT_ID),
    Field("userId", "user_id", json_values.TEXT),
    Field("bonusPointsEarned", "bonus_points_earned", json_values.COUNTER),
    Field("bonusPointsEarnedReason", "bonus_reason", json_values.TEXT),
    Field("createDate", "create_date", json_values.UTC_DATE),
    Field("dateScanned", "scanned_date", json_values.UTC_DATE),
    Field("finishedDate", "finished_date", json_values.UTC_DATE),
    Field("modifyDate", "modify_date", json_values.UTC_DATE),
    Field("pointsAwardedDate", "points_awarded_date", json_values.UTC_DATE),
    Field("pointsEarned", "points_earned", json_values.AMOUNT),
    Field("purchaseDate", "purchase_date", json_values.UTC_DATE),
    Field("purchasedItemCount", "item_count", json_values.COUNTER),
    Field("rewardsReceiptStatus", "status", json_values.TEXT),
    Field("totalSpent", "total_spent", json_values.AMOUNT),
)
ITEM_LIST_KEY = "rewardsReceiptItemList"
ITEM_FIELDS = (
    Field("barcode", "barcode", json_values.TEXT),
    Field("description", "description", json_values.TEXT_OR_EMPTY),
    Field("itemPrice", "item_price", json_values.AMOUNT),
    Field("finalPrice", "final_price", json_values.AMOUNT),
    Field("quantityPurchased", "quantity_purchased", json_values.QUANTITY),
)


def get_field_keys(fields: Sequence[Field]) -> list[str]:
    return [field.key for field in fields]


USER_JSON_SCHEMA = build_object_schema(*get_field_keys(USER_FIELDS))
BRAND_JSON_SCHEMA = build_object_schema(*get_field_keys(BRAND_FIELDS))
ITEM_LIST_JSON_SCHEMA = f"array<{build_object_schema(*get_field_keys(ITEM_FIELDS))}>"
RECEIPT_JSON_SCHEMA = build_object_schema(
    *get_field_keys(RECEIPT_FIELDS), **{ITEM_LIST_KEY: ITEM_LIST_JSON_SCHEMA}
)


def parse_users(lines: DataFrame, mend: RepairFn | None = None) -> DataFrame:
    return _convert_fields(parse_documents(lines, USER_JSON_SCHEMA), USER_FIELDS, mend)


def parse_brands(lines: DataFrame, mend: RepairFn | None = None) -> DataFrame:
    return _convert_fields(
        parse_documents(lines, BRAND_JSON_SCHEMA), BRAND_FIELDS, mend
    )


def parse_receipts(
    lines: DataFrame, mend: RepairFn | None = None, more: Sequence[Column] = ()
) -> DataFrame:
    """Parse receipts into header columns and a ``listed_items`` array with null for invalid items.

    ``more`` lists additional columns to select from ``document``.
    """
    documents_df = parse_documents(lines, RECEIPT_JSON_SCHEMA)
    return _convert_fields(
        documents_df, RECEIPT_FIELDS, mend, _parse_item_list(), *more
    )


PARSERS = {"users": parse_users, "brands": parse_brands, "receipts": parse_receipts}


def parse_exports(exports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Lazily parse each export with the parser for its source."""
    return {source: PARSERS[source](lines) for source, lines in exports.items()}


def stage_export(
    spark: SparkSession, source: str, export: Export, stage: Transform = materialize
) -> DataFrame:
    """Parse an export into a staging table, for jobs that scan it more than once."""
    if isinstance(export, str):
        return read_json_lines(spark, export, PARSERS[source], stage)
    return stage(PARSERS[source](export))


def stage_exports(
    spark: SparkSession, exports: Exports, stage: Transform = materialize
) -> dict[str, DataFrame]:
    return run_in_parallel(
        spark,
        lambda source: stage_export(spark, source, exports[source], stage),
        exports,
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "field", "line_text")


def get_rejected_lines(parsed_exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rejected lines from all sources, with the reason and the invalid field."""
    return union_all(
        parsed_df.filter(col("reason").isNotNull()).select(
            lit(source).alias("source"), "line_no", "reason", "field", "line_text"
        )
        for source, parsed_df in parsed_exports.items()
    )


def deduplicate_by_key(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rejected lines, then keep the first line for each key, treating null as a key."""
    valid_df = get_valid_lines(parsed_df).select("line_no", *spec.column_names)
    return keep_first(valid_df, spec.key, "line_no")


def extract_receipt_headers(receipts_df: DataFrame) -> DataFrame:
    """Select ``line_no`` and the header columns from valid receipt lines, keeping duplicate ids."""
    return receipts_df.select("line_no", *RECEIPTS.column_names)


def receipt_items(
    receipts_df: DataFrame,
    on_bad_item: OnBadItem = "truncate",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode valid receipt lines into one row per item, passing through the ``carry`` columns.

    By default the item list is truncated at the first invalid item, since the rest of the scan
    is unreliable. With ``on_bad_item="skip"``, only the invalid items are dropped.
    """
    if on_bad_item not in ("truncate", "skip"):
        raise ValueError(
            f"on_bad_item must be 'truncate' or 'skip', not {on_bad_item!r}"
        )
    items = col("listed_items")
    if on_bad_item == "truncate":
        items = truncate_at_first_bad_item(items)
    return (
        receipts_df.select("*", posexplode(items).alias("pos", "item"))
        .filter(col("item").isNotNull())
        .select("*", "item.*", item_id("receipt_id", "pos").alias("item_id"))
        .select("line_no", "pos", *ITEMS.column_names, *carry)
    )


def truncate_at_first_bad_item(items: Column) -> Column:
    """Return the items before the first invalid (null) item."""
    is_invalid = transform(items, lambda item: item.isNull())
    first_invalid_pos = array_position(array_append(is_invalid, True), True)
    return F.slice(items, 1, (first_invalid_pos - 1).cast("int"))


def build_rows(
    parsed_exports: Mapping[str, DataFrame], on_bad_item: OnBadItem = "truncate"
) -> dict[str, DataFrame]:
    """Build each table's rows from the parsed exports, without checking constraints."""
    receipts_df = get_valid_lines(parsed_exports["receipts"])
    return {
        "users": deduplicate_by_key(parsed_exports["users"], USERS),
        "brands": deduplicate_by_key(parsed_exports["brands"], BRANDS),
        "receipts": extract_receipt_headers(receipts_df),
        "items": receipt_items(receipts_df, on_bad_item),
    }


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Fill only numeric nulls with 0, so rows from other sources match the load's defaults."""
    return df.fillna(0)


def _convert_fields(
    documents_df: DataFrame,
    fields: Sequence[Field],
    mend: RepairFn | None,
    *more: Column,
) -> DataFrame:
    if mend:
        documents_df = documents_df.withColumn(
            "document", _repair_document(fields, mend)
        )
    read_exprs, first_invalid_key, output_cols = _build_conversions(fields)
    return (
        documents_df.withColumns(read_exprs)
        .withColumn("field", first_invalid_key)
        .select(*output_cols, *more)
    )


# The expressions below take thousands of JVM calls to build, so they are cached.
@cache
def _repair_document(fields: Sequence[Field], mend: RepairFn) -> Column:
    document = repaired = col("document")
    for field in fields:
        repaired = repaired.withField(field.key, mend(field, document[field.key]))
    return evaluate_once(repaired)


@cache
def _build_conversions(
    fields: Sequence[Field],
) -> tuple[dict[str, Column], Column, list[Column]]:
    """Return the per-field read expressions, the first invalid key and the output columns."""
    document = col("document")
    read_exprs = {
        column: conversion.read(document[key]) for key, column, conversion in fields
    }
    invalid_keys = [
        when(conversion.failed(col(column)), key)
        for key, column, conversion in fields
        if conversion.failed
    ]
    first_invalid_key = when(document.isNotNull(), coalesce(*invalid_keys))
    reason = (
        when(~col("is_json"), "malformed")
        .when(document.isNull(), "not_object")
        .when(col("field").isNotNull(), "bad_field")
    )
    output_cols = [
        col("line_no"),
        reason.alias("reason"),
        col("field"),
        when(reason.isNotNull(), col("line_text")).alias("line_text"),
        *(
            conversion.value(col(column)).alias(column)
            for _, column, conversion in fields
        ),
    ]
    return read_exprs, evaluate_once(first_invalid_key), output_cols


@cache
def _parse_item_list() -> Column:
    def read_item(item: Column) -> Column:
        read_exprs = [
            conversion.read(item[key]).alias(key) for key, _, conversion in ITEM_FIELDS
        ]
        return when(item.isNotNull(), struct(*read_exprs))

    def convert_item(item: Column) -> Column:
        is_invalid, values = item.isNull(), []
        for key, column, conversion in ITEM_FIELDS:
            values.append(conversion.value(item[key]).alias(column))
            if conversion.failed:
                is_invalid |= conversion.failed(item[key])
        return when(~is_invalid, struct(*values))

    item_list = col("document")[ITEM_LIST_KEY]
    return transform(transform(item_list, read_item), convert_item).alias(
        "listed_items"
    )
