"""Repair JSON members whose values are unambiguous but in a format that the load rejects.

Each repair targets one format that would get the line rejected and leaves other values unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    parse_json,
    regexp_substr,
    struct,
    to_variant_object,
    translate,
    unix_millis,
    when,
)

from tillroll.functions import json_values
from tillroll.functions.json_values import (
    get_variant_field,
    integer_or_null,
    string_or_null,
)
from tillroll.ingest.normalize import Field

DIGITS_PATTERN = r"\A[0-9]+\z"
UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ\z"
DECIMAL_COMMA_PATTERN = r"\A[0-9]+,[0-9]{2}\z"


def mend(field: Field, member: Column) -> Column:
    """Convert a member to the expected format. A JSON null that fails validation becomes absent."""
    if not field.conversion.failed:
        return member
    repair_fn = _REPAIRS.get(field.conversion.read)
    repaired = coalesce(repair_fn(member), member) if repair_fn else member
    return when(~is_variant_null(member), repaired)


def _wrap_in_object(key: str, value: Column) -> Column:
    return when(value.isNotNull(), to_variant_object(struct(value.alias(key))))


def _extract_match(member: Column, pattern: str) -> Column:
    return regexp_substr(string_or_null(member), lit(pattern))


def _repair_bare_id(member: Column) -> Column:
    return _wrap_in_object("$oid", string_or_null(member))


def _repair_reference_id(member: Column) -> Column:
    reference_id = get_variant_field(member, "$id")
    return when(is_variant_null(reference_id), parse_json(lit("{}"))).otherwise(
        _wrap_in_object("$id", _repair_bare_id(reference_id))
    )


def _repair_timestamp(member: Column) -> Column:
    """Repair a bare integer, or a ``$date`` with a digit string, ``$numberLong`` or ISO UTC time."""
    raw_date = get_variant_field(member, "$date")
    digits = _extract_match(
        coalesce(get_variant_field(raw_date, "$numberLong"), raw_date), DIGITS_PATTERN
    )
    iso_epoch_ms = unix_millis(
        _extract_match(raw_date, UTC_TIMESTAMP_PATTERN).try_cast("timestamp_ltz")
    )
    return _wrap_in_object(
        "$date",
        coalesce(integer_or_null(member), digits.try_cast("bigint"), iso_epoch_ms),
    )


def _repair_decimal_comma(member: Column) -> Column:
    return translate(_extract_match(member, DECIMAL_COMMA_PATTERN), ",", ".").cast(
        "variant"
    )


_REPAIRS = {
    json_values.OBJECT_ID.read: _repair_bare_id,
    json_values.REQUIRED_OBJECT_ID.read: _repair_bare_id,
    json_values.REFERENCE_ID.read: _repair_reference_id,
    json_values.UTC_DATE.read: _repair_timestamp,
    json_values.AMOUNT.read: _repair_decimal_comma,
}
