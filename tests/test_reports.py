from pathlib import Path

import pytest

from tests.support import assert_rows_equal, collect_tuples
from tillroll.quality import items
from tillroll.reports import brands, drilldowns
from tillroll.reports.purchases import normalize_keys
from tillroll.sources.data_folder import read_tables


def test_spend_differing_only_by_floating_point_error_is_a_tie(spark, data_folder):
    prices = [("z", 0.1), ("z", 0.2), ("a", 0.3)]
    data_dir = data_folder(
        users=[{"user_id": "u"}],
        brands=[{"barcode": "a", "name": None}, {"barcode": "z", "name": "Zed"}],
        receipts=[{"receipt_id": "r", "user_id": "u"}],
        items=[
            {
                "receipt_id": "r",
                "barcode": barcode,
                "final_price": price,
                "quantity_purchased": 1,
            }
            for barcode, price in prices
        ],
    )
    assert_rows_equal(
        brands.top_brand_by_spend(read_tables(spark, data_dir)), [(None, 0.3)]
    )


def test_normalized_keys_ignore_case_and_trailing_spaces(spark, data_folder):
    data_dir = data_folder(
        brands=[{"barcode": "A1", "name": "Oak"}, {"barcode": "b2", "name": "OAK "}],
        receipts=[{"receipt_id": "r1"}, {"receipt_id": "r2"}, {"receipt_id": "r3"}],
        items=[
            {"receipt_id": receipt_id, "barcode": barcode}
            for receipt_id, barcode in [("r1", "a1 "), ("r2", "B2"), ("r3", " b2")]
        ],
    )
    tables = read_tables(spark, data_dir)
    assert brands.top_brands_by_receipts(tables).isEmpty()
    assert_rows_equal(
        brands.top_brands_by_receipts(normalize_keys(tables)), [("oak", 2)]
    )


def test_brand_ranking_is_sorted_by_month_rank_and_name(spark, messy_data):
    rows = collect_tuples(drilldowns.scan_month_brand_ranking(spark, messy_data))
    sort_keys = [
        (month or "", rank, name is not None, name or "")
        for name, month, _, rank in rows
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[0][0] == "" != sort_keys[-1][0]
