"""Parse export lines as JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_documents(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line with ``schema``, adding the ``is_json`` and ``document`` columns.

    ``document`` is null if the line is invalid JSON or, for a struct or map schema, not an object.
    """
    # Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the
    # line in an array with its own hash as a sentinel: the hash is the second element only if
    # the line is exactly one JSON value.
    line_hash = xxhash64("line_text")
    wrapped_json = concat(
        lit("["), "line_text", lit(","), line_hash.cast("string"), lit("]")
    )
    is_json = try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(line_hash)
    document = when(col("is_json"), try_variant_get("_sealed", "$[0]", schema))
    return (
        lines.withColumn("_sealed", evaluate_once(try_parse_json(wrapped_json)))
        .withColumn("is_json", is_json)
        .withColumn("document", evaluate_once(document))
        .drop("_sealed")
    )


def build_object_schema(*keys: str, **typed_keys: str) -> str:
    """Build a DDL struct schema with ``keys`` as variants and ``typed_keys`` as the given types."""
    field_types = {**dict.fromkeys(keys, "variant"), **typed_keys}
    return (
        "struct<"
        + ", ".join(f"`{key}`: {data_type}" for key, data_type in field_types.items())
        + ">"
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    The optimizer inlines an ordinary expression into every filter that references it. A generator
    acts as an optimization barrier, so a line is parsed once regardless of downstream filters.
    """
    return explode(array(expr))
