import pytest

from tests.support import assert_rows_equal, make_lines_df, collect_tuples
from tests.worked_example import FEB_01, JAN_15, make_document, make_receipt
from tillroll.ingest import queries as ingest
from tillroll.ingest.quarantine import REJECTED_LINES
from tillroll.plans import incremental
from tillroll.plans import queries as jobs
from tillroll.sources.warehouse import Warehouse


def get_receipt_barcodes(warehouse, receipt_id: str) -> list[str]:
    items_df = warehouse.read("items").filter(f"receipt_id = '{receipt_id}'")
    return sorted(barcode for (barcode,) in collect_tuples(items_df.select("barcode")))


def test_rerun_with_same_target_resumes_from_existing_state(
    spark, data_folder, tmp_path
):
    data_dir = data_folder(
        receipts=[{"receipt_id": "stored"}], raw_receipts=[make_receipt("new", {})]
    )
    assert_rows_equal(
        jobs.append_new_receipts(spark, data_dir, str(tmp_path)), [(None, 2, 1, 1)]
    )
    assert_rows_equal(
        jobs.append_new_receipts(spark, data_dir, str(tmp_path)), [(None, 2, 0, 1)]
    )


def test_normalization_quarantines_invalid_lines_with_reasons(
    spark, data_folder, tmp_path
):
    # The invalid lines are synthetic.
    data_dir = data_folder(
        raw_users=[make_document("u"), make_document("v", role=None)],
        raw_brands=["[]", make_document("b")],
        raw_receipts=[make_receipt("r"), "{cut"],
    )
    queries = [
        ingest.normalize_users,
        ingest.normalize_brands,
        ingest.normalize_receipts,
    ]
    for query in [*queries, ingest.normalize_receipts]:
        assert query(spark, data_dir, str(tmp_path)).count() == 1
    assert_rows_equal(
        Warehouse(spark, str(tmp_path))
        .read(REJECTED_LINES)
        .drop("line_text", "export"),
        [
            ("users", 2, "bad_field", "role"),
            ("brands", 1, "not_object", None),
            ("receipts", 2, "malformed", None),
        ],
    )


def test_upsert_replaces_items_that_arrived_before_their_receipt(
    spark, data_folder, warehouse
):
    data_dir = data_folder(
        items=[{"receipt_id": key, "barcode": "early"} for key in "abc"]
    )
    jobs.upsert_receipts(spark, data_dir, warehouse.root)
    new_receipt = make_receipt("a", {"barcode": "appended"}, dateScanned=FEB_01)
    incremental.append_new_receipts(make_lines_df(spark, [new_receipt]), warehouse)
    assert (
        warehouse.tables()
        .pruned_to(["2021-02"])
        .items.filter("receipt_id = 'a'")
        .count()
        == 2
    )

    updates = [
        make_receipt(key, {"barcode": "merged"}, dateScanned=JAN_15) for key in "ab"
    ]
    incremental.upsert_receipts(make_lines_df(spark, updates), warehouse)
    assert [get_receipt_barcodes(warehouse, key) for key in "abc"] == [
        ["merged"],
        ["merged"],
        ["early"],
    ]
