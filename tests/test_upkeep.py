"""Tests for quarantine replay, receipt history and user erasure. All invalid lines are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, make_lines_df, collect_tuples
from tests.worked_example import FEB_01, FEB_10, JAN_15, make_document, make_receipt
from tillroll.ingest.quarantine import REJECTED_LINES
from tillroll.plans import erasure, history
from tillroll.plans import queries as jobs
from tillroll.reports.queries import top_brands_by_receipts
from tillroll.session import create_small_dataframe
from tillroll.sources import files

STILL_REJECTED = ("rejected", None, None, None, None)


def test_quarantine_replay_repairs_only_known_formats_and_is_idempotent(
    spark, data_folder, warehouse
):
    def make_user(created_date: object) -> dict:
        return make_document("u", createdDate=created_date)

    def repaired_user(
        created_date: date | None = None, user_id: str | None = "u"
    ) -> tuple:
        return "mended", user_id, created_date, None, 0

    cases_by_source = {
        "users": [
            ({"_id": "bare", "role": None}, "_id", repaired_user(user_id="bare")),
            ({"_id": None}, "_id", repaired_user(user_id=None)),
            (make_document("u", role=5), "role", STILL_REJECTED),
            (make_user(None), "createdDate", repaired_user()),
            (make_user(-1), "createdDate", repaired_user(date(1969, 12, 31))),
            (
                make_user({"$date": "0086400000"}),
                "createdDate",
                repaired_user(date(1970, 1, 2)),
            ),
            (
                make_user({"$date": {"$numberLong": "1"}}),
                "createdDate",
                repaired_user(date(1970, 1, 1)),
            ),
            (
                make_user({"$date": "2024-08-03T00:15:00Z"}),
                "createdDate",
                repaired_user(date(2024, 8, 3)),
            ),
            (
                make_user({"$date": "2023-02-29T00:15:00Z"}),
                "createdDate",
                STILL_REJECTED,
            ),
            (make_user({"$date": "2024-08-03"}), "createdDate", STILL_REJECTED),
            (make_user({"$date": {"$numberLong": 1}}), "createdDate", STILL_REJECTED),
            (make_user({"$date": "9" * 30}), "createdDate", STILL_REJECTED),
            (make_user("1722680100000"), "createdDate", STILL_REJECTED),
            (make_user(1.5), "createdDate", STILL_REJECTED),
            ("{cut", None, STILL_REJECTED),
        ],
        "brands": [
            (
                make_document("b1", cpg={"$id": "maker"}),
                "cpg",
                ("mended", "b1", None, None, 0),
            ),
            (
                make_document("b2", cpg={"$id": None}),
                "cpg",
                ("mended", "b2", None, None, 0),
            ),
            (make_document("b3", cpg="maker"), "cpg", STILL_REJECTED),
        ],
        "receipts": [
            (
                make_receipt(
                    "r1", {"barcode": "7"}, {"itemPrice": "1,50"}, totalSpent="12,50"
                ),
                "totalSpent",
                ("mended", "r1", None, 12.5, 1),
            ),
            (
                make_document("r2", pointsEarned=None),
                "pointsEarned",
                ("mended", "r2", None, 0.0, 0),
            ),
            (
                make_receipt("r3", createDate=5, totalSpent="1,250"),
                "createDate",
                STILL_REJECTED,
            ),
            ({"_id": None}, "_id", STILL_REJECTED),
        ],
    }
    exports = {
        f"raw_{source}": [case[0] for case in cases]
        for source, cases in cases_by_source.items()
    }
    data_dir = data_folder(
        **{name: [*lines, make_document("sound")] for name, lines in exports.items()}
    )
    expected = [
        (source, line_no, field, *outcome)
        for source, cases in cases_by_source.items()
        for line_no, (_, field, outcome) in enumerate(cases, start=1)
    ]
    for _ in range(2):
        assert_rows_equal(
            jobs.replay_quarantine(spark, data_dir, warehouse.root), expected
        )
    cpg_ids_df = warehouse.read("mended_brands").select("line_no", "cpg_id")
    assert_rows_equal(cpg_ids_df, [(1, "maker"), (2, None)])
    assert_rows_equal(
        warehouse.read("mended_items").select("line_no", "barcode"), [(1, "7")]
    )
    malformed_df = (
        warehouse.read(REJECTED_LINES)
        .filter("field IS NULL")
        .select("reason", "line_text")
    )
    assert_rows_equal(malformed_df, [("malformed", "{cut")])


def test_late_version_splits_validity_period_and_rerun_is_idempotent(
    spark, data_folder, warehouse
):
    def make_version(status: str, modify_date: dict, **fields) -> dict:
        return make_receipt(
            "r", rewardsReceiptStatus=status, modifyDate=modify_date, **fields
        )

    stored_receipt = {
        "receipt_id": "r",
        "status": "pending",
        "points_earned": 0.0,
        "total_spent": 0.0,
    }
    data_dir = data_folder(
        receipts=[
            stored_receipt,
            {"receipt_id": "other", "scanned_date": date(2020, 5, 5)},
        ],
        raw_receipts=[
            make_version("REJECTED", FEB_10),
            make_version("Pending", FEB_10, dateScanned=JAN_15),
        ],
    )
    unchanged_row = ("other", 1, None, None, None, None, None, True)
    initial_df = jobs.receipt_history(spark, data_dir, warehouse.root)
    assert_rows_equal(
        initial_df, [unchanged_row, ("r", 1, "PENDING", 0.0, 0.0, None, None, True)]
    )

    unchanged_partition = warehouse.folders(history.HISTORY)[0]
    for _ in range(2):
        history.record_history(
            make_lines_df(spark, [make_version("Accepted", FEB_01)]), warehouse
        )
    assert_rows_equal(
        warehouse.read(history.HISTORY).drop("scan_month"),
        [
            unchanged_row,
            ("r", 1, "PENDING", 0.0, 0.0, None, date(2021, 2, 1), False),
            ("r", 2, "ACCEPTED", 0.0, 0.0, date(2021, 2, 1), date(2021, 2, 10), False),
            ("r", 3, "PENDING", 0.0, 0.0, date(2021, 2, 10), None, True),
        ],
    )
    assert unchanged_partition.endswith(
        "2020-05"
    ) and unchanged_partition in warehouse.folders(history.HISTORY)


def test_erasure_retry_leaves_no_erased_rows_in_output_files(
    spark, data_folder, tmp_path, monkeypatch
):
    retained_lines = [
        '{"userId": "gone2"}',
        '{"userId": "gon\\u0065"}',
        '"gone',
        "gone",
    ]
    data_dir = data_folder(
        users=[{"user_id": "gone"}, {"user_id": "GONE"}],
        receipts=[
            {"receipt_id": "theirs", "user_id": "gone"},
            {"receipt_id": "nobody's"},
        ],
        items=[
            {"receipt_id": "theirs"},
            {"receipt_id": "theirs"},
            {"receipt_id": None},
        ],
        raw_users=[
            make_document("gone"),
            make_document("gone"),
            '{"a": "say "hi"", "b',
        ],
        raw_receipts=[
            '{"_id": {"$oid": "theirs"}, "cut',
            '"x"gone"y"',
            *retained_lines,
        ],
    )

    def run_erasure(*user_ids: str | None):
        user_ids_df = create_small_dataframe(
            spark, [(user_id,) for user_id in user_ids], "id string"
        )
        return jobs.erase_users(spark, data_dir, user_ids_df, str(tmp_path))

    def fail_raw_and_item_writes(df, path, original_write=files.write_once):
        if "/raw_" in path or "items" in path:
            raise OSError("stopped for the test")
        original_write(df, path)

    ids_to_erase = ("gone", "gone", 'say "hi"', None)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(files, "write_once", fail_raw_and_item_writes)
        run_erasure(*ids_to_erase)
    expected_counts = [
        ("app_users", 2, 1, 1),
        ("receipts", 2, 1, 1),
        ("receipt_items", 3, 2, 1),
        ("raw_users", 3, 3, 0),
        ("raw_receipts", 6, 2, 4),
    ]
    assert_rows_equal(run_erasure(*ids_to_erase), expected_counts)
    stored_rows = [
        row
        for file in tmp_path.rglob("part*parquet")
        for row in collect_tuples(pq.read_table(file))
    ]
    assert len(stored_rows) == 7 and {row[1] for row in stored_rows} >= set(
        retained_lines
    )

    assert_rows_equal(
        run_erasure(*ids_to_erase),
        [(name, after, 0, after) for name, _, _, after in expected_counts],
    )
    with pytest.raises(erasure.TargetInUseError):
        run_erasure("GONE")


def test_reports_run_on_erasure_output(spark, data_folder, tmp_path):
    data_dir = data_folder(
        users=[{"user_id": "gone", "active": False}, {"user_id": "stays"}],
        brands=[{"barcode": "1", "name": "Acorn"}],
        receipts=[
            {"receipt_id": user_id, "user_id": user_id} for user_id in ("gone", "stays")
        ],
        items=[
            {"receipt_id": user_id, "barcode": "1"} for user_id in ("gone", "stays")
        ],
        raw_brands=[make_document("b")],
    )
    jobs.erase_users(spark, data_dir, target=str(tmp_path))
    assert_rows_equal(top_brands_by_receipts(spark, str(tmp_path)), [("Acorn", 1)])
    assert len(pq.read_table(tmp_path / "raw_brands.parquet")) == 1
