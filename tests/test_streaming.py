import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    get_executed_plan,
    make_lines_df,
)
from tests.worked_example import make_document, make_receipt
from tillroll.session import create_small_dataframe
from tillroll.sources.data_folder import read_tables
from tillroll.streaming import figures, loading, queries
from tillroll.streaming.outputs import BatchPartitionedTable, UpsertTable
from tillroll.streaming.replay import Feed, replay
from tillroll.streaming.sessions import SESSION_GAP_MS, WEEK_MS, ScanSessions


@pytest.mark.parametrize(
    ("query", "stop_after", "definition"),
    [
        (queries.stream_receipt_ingest, "items", "stream_receipt_ingest"),
        (queries.stream_user_dedup, "users", "normalize_users"),
        (queries.stream_receipt_upsert, "receipts", "stream_receipt_upsert"),
        (queries.stream_spend_by_status, "sums", "stream_spend_by_status"),
        (queries.stream_monthly_brand_ranking, "counts", "monthly_brand_ranking"),
        (queries.stream_daily_item_quality, "days", "stream_daily_item_quality"),
        (queries.stream_scan_sessions, "scans", "stream_scan_sessions"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, messy_data, tmp_path, monkeypatch, query, stop_after, definition
):
    original_write = BatchPartitionedTable.write

    def write_then_fail(table, batch_id, df):
        original_write(table, batch_id, df)
        if batch_id == 1 and table.path.endswith(stop_after):
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(BatchPartitionedTable, "write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            query(spark, messy_data, str(tmp_path))
    resumed_df = query(spark, messy_data, str(tmp_path))
    assert_matches_reference(resumed_df.toArrow(), definition, messy_data)


def test_user_dedup_keeps_first_valid_record_per_id(spark, tmp_path):
    batch_lines = [
        [
            make_document("a", state="first"),
            make_document("a", state="second"),
            make_document("b", role=None),
        ],
        [],
        [
            make_document("a", state="late"),
            make_document("b", state="sound"),
            {"state": "no id"},
        ],
    ]
    job = loading.UserDedup(spark, str(tmp_path))
    batches = [
        make_lines_df(spark, lines, 10 * index)
        for index, lines in enumerate(batch_lines)
    ]
    replay(Feed(f"{tmp_path}/landing", batches, job.start))
    users_df = job.users.read().select("user_id", "state")
    assert_rows_equal(users_df, [("a", "first"), ("b", "sound"), (None, "no id")])


def test_late_scan_merges_sessions_and_counts_shared_receipt_once(spark, tmp_path):
    def make_scan(receipt_id: str, num_gaps: int, offset_ms: int = 1) -> dict:
        return make_receipt(
            receipt_id, userId="u", dateScanned={"$date": num_gaps * gap_ms + offset_ms}
        )

    gap_ms = SESSION_GAP_MS
    batch_lines = [
        [
            make_scan("r0", 0),
            make_scan("r1", 5),
            make_scan("r1", 7),
            make_scan("r2", 8, offset_ms=2),
        ],
        [{"not": "a scan"}],
        [make_scan("r3", 6), make_scan("r3", 6)],
    ]
    job = ScanSessions(spark, str(tmp_path))
    replay(
        Feed(
            f"{tmp_path}/landing",
            [make_lines_df(spark, lines) for lines in batch_lines],
            job.start,
        )
    )
    assert_rows_equal(
        job.sessions.read(),
        [
            ("u", 1, 1, 1),
            ("u", 5 * gap_ms + 1, 7 * gap_ms + 1, 2),
            ("u", 8 * gap_ms + 2, 8 * gap_ms + 2, 1),
        ],
    )


def test_very_late_scan_rewrites_only_affected_session(spark, tmp_path):
    def make_scan(user_id: str, timestamp_ms: int) -> dict:
        return make_receipt(
            f"r{timestamp_ms}", userId=user_id, dateScanned={"$date": timestamp_ms}
        )

    weekly_scans = [
        make_scan(user_id, week * WEEK_MS)
        for user_id in ("late", "other")
        for week in range(1, 21)
    ]
    batch_lines = [weekly_scans, [make_scan("late", 2 * WEEK_MS - SESSION_GAP_MS)]]
    job = ScanSessions(spark, str(tmp_path))
    replay(
        Feed(
            f"{tmp_path}/landing",
            [make_lines_df(spark, lines) for lines in batch_lines],
            job.start,
        )
    )
    assert job.sessions.read().count() == 40
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sessions/batch_id=1"),
        [
            ("late", 2 * WEEK_MS, 2 * WEEK_MS, 1, False),
            ("late", 2 * WEEK_MS - SESSION_GAP_MS, 2 * WEEK_MS, 2, True),
        ],
    )


def test_batch_join_uses_bucketing_of_static_receipts(
    shuffling_spark, sample_data, tmp_path
):
    tables = read_tables(shuffling_spark, sample_data)
    job = figures.MonthlyBrandRanking(shuffling_spark, str(tmp_path), tables)
    large_batch_plan = get_executed_plan(job.with_months(tables.items))
    assert (
        large_batch_plan.count("Exchange") == 1 and "Bucketed: true" in large_batch_plan
    )
    small_batch_df = job.with_months(
        create_small_dataframe(shuffling_spark, [("r",)], "receipt_id string")
    )
    assert re.search(
        r"SelectedBucketsCount: 1 out of", get_executed_plan(small_batch_df)
    )


def test_daily_quality_alerts_only_above_threshold(spark, tmp_path):
    item_with_barcode = {"barcode": "1"}
    lines = [
        make_receipt("r1", {}, *[item_with_barcode] * 9, dateScanned={"$date": 1}),
        make_receipt("r2", {}, *[item_with_barcode] * 8),
    ]
    job = figures.DailyItemQuality(spark, str(tmp_path))
    replay(Feed(f"{tmp_path}/landing", [make_lines_df(spark, lines)], job.start))
    assert_rows_equal(
        job.days.read().select("item_rows", "alert"), [(10, False), (9, True)]
    )


def test_upsert_table_is_correct_across_full_snapshots_and_retries(spark, tmp_path):
    ddl = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), ddl, ["key"], full_every=2)
    assert table.read().isEmpty()
    expected = {}
    for batch_id in range(5):
        upserts = {None: batch_id, batch_id: batch_id}
        deleted_keys = [None, batch_id - 2]
        for _ in range(2):
            table.apply(
                batch_id,
                create_small_dataframe(spark, list(upserts.items()), ddl),
                create_small_dataframe(spark, [(key, 0) for key in deleted_keys], ddl),
            )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert_rows_equal(table.read(), expected.items())
