"""Test the conversion rules on individual values. All invalid lines and values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length

from tests.support import assert_rows_equal, make_lines_df, collect_tuples
from tests.worked_example import make_document, make_receipt
from tillroll.ingest import audits, normalize

REJECTED = "rejected"


def outcomes(parsed_df, column: str) -> list:
    """Return the column's values in line order, with REJECTED for each rejected line."""
    rows = collect_tuples(parsed_df.orderBy("line_no").select("reason", column))
    return [REJECTED if reason else value for reason, value in rows]


def parse_receipt_items(spark, receipts: list, **options):
    parsed_df = normalize.parse_receipts(make_lines_df(spark, receipts))
    return normalize.receipt_items(normalize.get_valid_lines(parsed_df), **options)


def test_line_must_contain_exactly_one_json_object(spark):
    cases = [
        ("{}", None),
        (' \t{"state": "WI"}\r', None),
        ("", "malformed"),
        ("   ", "malformed"),
        ('{"state": "W', "malformed"),
        ("{} trailing", "malformed"),
        ("{}{}", "malformed"),
        ("{},{}", "malformed"),
        ("{}]", "malformed"),
        ("{},1]", "malformed"),
        ('{"a": 1,}', "malformed"),
        ("{'a': 1}", "malformed"),
        ("[{}", "malformed"),
        ("null", "not_object"),
        ("17", "not_object"),
        ('"{}"', "not_object"),
        ("[{}]", "not_object"),
    ]
    parsed_df = normalize.parse_users(make_lines_df(spark, [line for line, _ in cases]))
    assert collect_tuples(parsed_df.orderBy("line_no").select("reason")) == [
        (reason,) for _, reason in cases
    ]


def test_dates_are_parsed_in_utc(spark):
    cases = [
        ({"$date": 1_612_137_599_999}, date(2021, 1, 31)),
        ({"$date": 1_612_137_600_000}, date(2021, 2, 1)),
        ({"$date": 1.6121376e12, "note": "x"}, date(2021, 2, 1)),
        ({"$date": -1}, date(1969, 12, 31)),
        ({"$date": -62_135_596_800_000}, date(1, 1, 1)),
        ({"$date": 253_402_300_799_999}, date(9999, 12, 31)),
        ({"$date": -62_135_596_800_001}, REJECTED),
        ({"$date": 253_402_300_800_000}, REJECTED),
        ({"$date": 10**30}, REJECTED),
        ({}, None),
        ({"$date": 0}, None),
        ({"$date": None}, None),
        ({"$date": ""}, None),
        ({"$date": "0"}, REJECTED),
        ({"$date": "1612137600000"}, REJECTED),
        ({"$date": {"$numberLong": "1"}}, REJECTED),
        (1_612_137_600_000, REJECTED),
        (None, REJECTED),
        ([], REJECTED),
    ]
    parsed_df = normalize.parse_users(
        make_lines_df(spark, [{"lastLogin": raw} for raw, _ in cases])
    )
    assert outcomes(parsed_df, "last_login") == [expected for _, expected in cases]


def test_amounts_are_numbers_or_decimal_strings(spark):
    valid_cases = [
        (3, 3.0),
        (0.1, 0.1),
        (" -2.50 ", -2.5),
        ("1.5e1", 15.0),
        (".5", 0.5),
        ("+7.", 7.0),
    ]
    invalid_values = [
        None,
        "",
        " ",
        "n/a",
        "12,50",
        "$4",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        [1],
        {},
    ]
    invalid_values += ["1e999", "-1e999"]
    values = [raw for raw, _ in valid_cases] + invalid_values
    lines_df = make_lines_df(
        spark,
        [make_receipt("r", totalSpent=raw) for raw in values] + [make_receipt("r")],
    )
    expected = (
        [number for _, number in valid_cases] + [REJECTED] * len(invalid_values) + [0.0]
    )
    assert outcomes(normalize.parse_receipts(lines_df), "total_spent") == expected


def test_quantities_are_truncated_toward_zero_but_strings_must_be_integers(spark):
    values = [2.7, -2.7, " 4 ", "-3", "2.7", "", None, [1]]
    receipts = [make_receipt(repr(raw), {"quantityPurchased": raw}) for raw in values]
    quantities_df = parse_receipt_items(spark, receipts).select(
        "receipt_id", "quantity_purchased"
    )
    assert_rows_equal(
        quantities_df, [("2.7", 2), ("-2.7", -2), ("' 4 '", 4), ("'-3'", -3)]
    )


def test_defaults_apply_to_missing_keys_but_not_nulls(spark):
    documents = [
        {},
        {"role": "straße", "active": None},
        {"role": None},
        {"role": 5},
        {"Role": 5},
    ]
    parsed_df = normalize.parse_users(make_lines_df(spark, documents))
    assert outcomes(parsed_df, "role") == ["", "STRASSE", REJECTED, REJECTED, ""]
    assert outcomes(parsed_df, "active") == [False, None, REJECTED, REJECTED, False]


def test_only_receipts_require_an_id_wrapper(spark):
    lines_df = make_lines_df(
        spark, [{}, {"_id": {}}, make_document(None), {"_id": None}, {"_id": "bare"}]
    )
    assert (
        outcomes(normalize.parse_brands(lines_df), "brand_id")
        == [None] * 3 + [REJECTED] * 2
    )
    expected = [REJECTED, REJECTED, None, REJECTED, REJECTED]
    assert outcomes(normalize.parse_receipts(lines_df), "receipt_id") == expected


def test_text_is_decoded_but_otherwise_unchanged(spark):
    lines = [
        '{"barcode": " 007\\u00e9\\ud83d\\ude00 "}',
        {"barcode": 10**21},
        {"barcode": None},
    ]
    parsed_df = normalize.parse_brands(make_lines_df(spark, lines))
    assert outcomes(parsed_df, "barcode") == [" 007é😀 ", "1" + "0" * 21, None]


def test_rejection_reports_first_invalid_field_regardless_of_key_order(spark):
    parsed = normalize.parse_exports(
        {
            "users": make_lines_df(
                spark, [{"lastLogin": 1, "createdDate": 1, "role": None}]
            ),
            "receipts": make_lines_df(
                spark, [make_receipt("r", purchaseDate=1, pointsEarned="")]
            ),
        }
    )
    rejected_df = normalize.get_rejected_lines(parsed).select(
        "source", "reason", "field"
    )
    assert_rows_equal(
        rejected_df,
        [("users", "bad_field", "role"), ("receipts", "bad_field", "pointsEarned")],
    )


def test_bad_item_truncates_list_unless_skipped(spark):
    receipts = [make_receipt("r", {}, "no object", {}, {"itemPrice": None}, {})]
    assert_rows_equal(parse_receipt_items(spark, receipts).select("pos"), [(0,)])
    assert_rows_equal(
        parse_receipt_items(spark, receipts, on_bad_item="skip").select("pos"),
        [(0,), (2,), (4,)],
    )
    with pytest.raises(ValueError, match="on_bad_item"):
        parse_receipt_items(spark, receipts, on_bad_item="keep")


def test_valid_items_after_bad_item_are_recoverable(spark):
    valid_item = {"barcode": "9", "finalPrice": "1.5", "quantityPurchased": 2}
    lines_df = make_lines_df(
        spark, [make_receipt("r1", {}, None, valid_item, 5), make_receipt("r2", {})]
    )
    bad_item_lines_df = audits.find_lines_with_bad_items(lines_df)
    assert_rows_equal(
        audits.summarize_item_losses(bad_item_lines_df), [(1, "r1", 4, 1, 2, 1, 3.0)]
    )
    recovered_df = audits.find_recoverable_items(bad_item_lines_df).drop("item_id")
    assert_rows_equal(recovered_df, [(1, 2, "r1", "9", "", 0.0, 1.5, 2)])


def test_item_ids_differ_by_receipt_and_position_only(spark):
    ids = [None, "", "1", "1:1", ":", "1"]
    items_df = parse_receipt_items(
        spark, [make_receipt(receipt_id, *[{}] * 12) for receipt_id in ids]
    )
    counts_df = items_df.agg(
        count("item_id"), count_distinct("item_id"), F.max(length("item_id"))
    )
    assert_rows_equal(counts_df, [(6 * 12, 5 * 12, 32)])
