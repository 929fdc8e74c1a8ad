"""Conversions from the members of a JSON document to typed values.

A member is a JSON field held in a variant column. It is SQL null if the key is absent and variant
null if the JSON value is ``null``. The difference matters: defaults apply only to absent keys.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    isnull,
    lit,
    parse_json,
    regexp_extract,
    schema_of_variant,
    to_json,
    try_variant_get,
    upper,
    when,
)

from tillroll.functions.scalars import MAX_EPOCH_MS, MIN_EPOCH_MS, utc_day

# Stricter than Spark's cast, which also parses "NaN", "1d" and hexadecimal strings as numbers.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# JSON values, besides zero, that represent a missing date in a $date wrapper.
EMPTY_DATES = ("null", '""', "{}", "[]", "false")


class Conversion(NamedTuple):
    """Functions that convert a JSON member to a typed value and validate it.

    ``read`` does the expensive variant parsing. ``value`` and ``failed`` are cheap functions of
    its result, so each member is parsed once. If ``failed`` is None, all input is accepted.
    """

    read: Callable[[Column], Column]
    value: Callable[[Column], Column] = lambda parsed: parsed
    failed: Callable[[Column], Column] | None = None

    def apply(self, member: Column) -> Column:
        return self.value(self.read(member))


def try_cast_variant(member: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if the cast fails."""
    return try_variant_get(member, "$", data_type)


def get_variant_field(member: Column, key: str, data_type: str = "variant") -> Column:
    """Return the value at ``key``, or null if it is absent or ``member`` is not an object."""
    return try_variant_get(member, f"$['{key}']", data_type)


def is_object(member: Column) -> Column:
    return try_cast_variant(member, "struct<>").isNotNull()


def json_type(member: Column) -> Column:
    """Return the original JSON type of a member, or null if it is absent."""
    # Check for objects and arrays first, because inferring their full schema is slow.
    scalar_type = schema_of_variant(member)
    return (
        when(is_variant_null(member), "null")
        .when(is_object(member), "object")
        .when(try_cast_variant(member, "array<struct<>>").isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(member.isNotNull(), "number")
    )


def string_or_null(member: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(
        schema_of_variant(member) == "STRING", try_cast_variant(member, "string")
    )


def integer_or_null(member: Column) -> Column:
    """Return the value of a JSON integer, or null for any other type."""
    return when(
        schema_of_variant(member) == "BIGINT", try_cast_variant(member, "bigint")
    )


def default_if_absent(member: Column, value: Column, default: object) -> Column:
    """Return ``default`` if the key is absent, else ``value``. A JSON null counts as present."""
    return when(member.isNull(), default).otherwise(value)


def _read_text(member: Column) -> Column:
    return try_cast_variant(member, "string")


def _read_amount(member: Column) -> Column:
    number = regexp_extract(_read_text(member), DECIMAL_PATTERN, 0).try_cast("double")
    return default_if_absent(member, number, 0.0)


def _is_invalid_amount(number: Column) -> Column:
    return number.isNull() | (F.abs(number) == float("inf"))


def _read_wrapper(member: Column, key: str, data_type: str) -> Column:
    """Cast to a single-field struct. An absent member is read as ``{}``; a non-object as null."""
    return try_cast_variant(
        coalesce(member, parse_json(lit("{}"))), f"struct<`{key}`: {data_type}>"
    )


def _read_id_wrapper(member: Column) -> Column:
    return _read_wrapper(member, "$oid", "string")


def _read_required_id_wrapper(member: Column) -> Column:
    return when(get_variant_field(member, "$oid").isNotNull(), _read_id_wrapper(member))


def _read_reference_id_wrapper(member: Column) -> Column:
    return when(
        member.isNull() | is_object(member),
        _read_id_wrapper(get_variant_field(member, "$id")),
    )


def _unwrap_id(wrapper: Column) -> Column:
    return wrapper["$oid"]


def _read_epoch_ms(member: Column) -> Column:
    """Extract epoch milliseconds from a ``$date`` wrapper; 0 if missing, null if unparseable."""
    # Serializing to JSON keeps the quotes on strings, so only JSON numbers cast successfully.
    date_json = to_json(get_variant_field(member, "$date"))
    is_empty = is_object(member) & coalesce(date_json.isin(*EMPTY_DATES), lit(True))
    return coalesce(date_json.try_cast("double"), when(member.isNull() | is_empty, 0.0))


def _is_invalid_timestamp(epoch_ms: Column) -> Column:
    return epoch_ms.isNull() | ~epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


# Strings are unchanged; numbers are cast to strings.
TEXT = Conversion(_read_text)
TEXT_OR_EMPTY = Conversion(
    lambda member: default_if_absent(member, _read_text(member), "")
)

# An uppercased string, empty if absent.
UPPER_TEXT = Conversion(
    lambda member: default_if_absent(member, string_or_null(member), ""), upper, isnull
)

# A boolean, false if absent.
FLAG = Conversion(
    lambda member: default_if_absent(member, try_cast_variant(member, "boolean"), False)
)

# An integer; 0 if absent, null or invalid.
COUNTER = Conversion(lambda member: coalesce(try_cast_variant(member, "int"), lit(0)))

# A number truncated toward zero, or an integer string; 1 if absent.
QUANTITY = Conversion(
    lambda member: default_if_absent(member, try_cast_variant(member, "int"), 1),
    failed=isnull,
)

# A number or a decimal string that fits in a double; 0 if absent.
AMOUNT = Conversion(_read_amount, failed=_is_invalid_amount)

# {"$oid": id}. A required id may be null, but its wrapper and key must be present.
OBJECT_ID = Conversion(_read_id_wrapper, _unwrap_id, isnull)
REQUIRED_OBJECT_ID = Conversion(_read_required_id_wrapper, _unwrap_id, isnull)

# A reference to another collection: {"$id": {"$oid": id}}.
REFERENCE_ID = Conversion(_read_reference_id_wrapper, _unwrap_id, isnull)

# {"$date": epoch milliseconds} as a UTC date, null if absent or empty.
UTC_DATE = Conversion(_read_epoch_ms, utc_day, _is_invalid_timestamp)
