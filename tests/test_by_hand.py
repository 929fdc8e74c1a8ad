"""Test ties, nulls and boundaries against hand-computed results, independent of the reference SQL."""

from datetime import date, timedelta

from tests.support import assert_rows_equal
from tests.worked_example import make_receipt
from tillroll.analytics import queries as analytics
from tillroll.plans import queries as jobs
from tillroll.quality import queries as quality
from tillroll.reports import queries as reports


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_item_rows(*values: tuple) -> list[dict]:
    return rows("receipt_id barcode final_price quantity_purchased", *values)


def day(month: int, day_of_month: int = 1) -> date:
    return date(2024, month, day_of_month)


def test_rollup_counts_items_once_and_distinguishes_null_groups_from_totals(
    spark, data_folder
):
    data_dir = data_folder(
        brands=rows(
            "brand_id barcode category cpg_id name",
            ("B", "1", "Tea", "m", "Oak"),
            ("a", "1", "Loses", "to", "capital B"),
            ("c", "2", "Tea", "m", None),
            ("d", "3", None, None, None),
        ),
        receipts=rows("receipt_id", ("r",), ("s",)),
        items=make_item_rows(
            ("r", "1", 2.0, 3),
            ("r", "2", 1.0, 1),
            ("s", "1", None, 1),
            ("s", "3", 0.5, 1),
            ("no receipt", "1", 9.0, 1),
        ),
    )
    assert_rows_equal(
        reports.category_spend_rollup(spark, data_dir),
        [
            (0, None, None, None, 4, 2, 7.5),
            (1, "Tea", None, None, 3, 2, 7.0),
            (2, "Tea", "m", None, 3, 2, 7.0),
            (3, "Tea", "m", "Oak", 2, 2, 6.0),
            (3, "Tea", "m", None, 1, 1, 1.0),
            *((depth, None, None, None, 1, 1, 0.5) for depth in (1, 2, 3)),
        ],
    )


def test_state_top_brands_normalizes_states_and_includes_ties(spark, data_folder):
    baskets = {"r1": "aabcde", "r2": "abcd", "r3": "a", "r4": "?", "r5": "e", "r6": "e"}
    data_dir = data_folder(
        users=rows("user_id state", ("u", " wi"), ("v", "WI"), ("w", " "), ("x", None)),
        brands=[{"barcode": name, "name": name} for name in "abcde"],
        receipts=rows("receipt_id user_id", *zip(baskets, "uuvvwx")),
        items=[
            {"receipt_id": receipt_id, "barcode": barcode}
            for receipt_id in baskets
            for barcode in baskets[receipt_id]
        ],
    )
    assert_rows_equal(
        reports.state_top_brands(spark, data_dir),
        [
            ("WI", "a", 3, 2, 1.0, 1),
            *(("WI", name, 2, 1, 2 / 3, 2) for name in "bcd"),
            (None, "e", 2, 2, 1.0, 1),
        ],
    )


def test_new_user_window_covers_signup_month_and_next_five(spark, data_folder):
    data_dir = data_folder(
        users=rows("user_id created_date", ("january", day(1, 31)), ("july", day(7))),
        brands=rows("barcode name", ("a", "Ash"), ("n", None), ("z", "Zed")),
        receipts=rows(
            "receipt_id user_id scanned_date",
            ("r1", "january", day(1, 2)),
            ("r2", "january", day(6, 30)),
            ("before signing up", "july", day(6)),
            ("only marks a month", None, day(7)),
        ),
        items=make_item_rows(
            ("r1", "z", 2.0, 1),
            ("r2", "n", 1.0, 2),
            ("before signing up", "a", None, 1),
        ),
    )
    assert_rows_equal(
        reports.new_user_brands_by_month(spark, data_dir),
        [
            ("2024-01", "Zed", 2.0, "Zed", 1),
            ("2024-06", None, 2.0, None, 1),
            ("2024-07", "Ash", 0.0, "Ash", 1),
        ],
    )


def test_status_summary_counts_receipts_once_and_ignores_negative_review_durations(
    spark, data_folder
):
    def make_reviewed_receipt(review_days: int) -> dict:
        return {
            "status": "ok",
            "scanned_date": day(3),
            "finished_date": day(3) + timedelta(review_days),
        }

    data_dir = data_folder(
        receipts=[
            *map(make_reviewed_receipt, range(10)),
            {
                **make_reviewed_receipt(-5),
                "receipt_id": "r",
                "user_id": "u",
                "total_spent": 4.0,
            },
            {
                "status": "OK",
                "scanned_date": day(3, 31),
                "total_spent": 2.0,
                "points_earned": 7.0,
            },
            {"status": "ok "},
        ],
        items=make_item_rows(
            ("r", None, None, 2), ("r", None, None, 3), ("r", None, None, None)
        ),
    )
    assert_rows_equal(
        reports.monthly_status_summary(spark, data_dir),
        [
            ("2024-03", "OK", 12, 1, 3.0, 7.0, 5, 8),
            (None, "OK ", 1, 0, None, 0.0, 0, None),
        ],
    )


def test_active_user_windows_span_exactly_7_and_30_days(spark, data_folder):
    scans = [
        ("u", day(1)),
        ("u", day(1)),
        ("u", None),
        *((None, day(1, n)) for n in (7, 8, 30)),
    ]
    data_dir = data_folder(
        receipts=rows("user_id scanned_date", *scans, ("U", day(1, 31)))
    )
    assert_rows_equal(
        analytics.rolling_active_users(spark, data_dir),
        [
            (day(1), 2, 1, 1, 1),
            (day(1, 7), 1, 0, 1, 1),
            (day(1, 8), 1, 0, 0, 1),
            (day(1, 30), 1, 0, 0, 1),
            (day(1, 31), 1, 1, 1, 1),
        ],
    )


def test_user_value_scores_preserve_ties_and_round_totals_before_summing(
    spark, data_folder
):
    data_dir = data_folder(
        receipts=rows(
            "user_id status scanned_date total_spent",
            ("a", "accepted", day(1, 9), 0.125),
            ("a", "ACCEPTED", day(1, 1), 0.125),
            ("b", "ACCEPTED", day(1, 9), None),
            ("c", "ACCEPTED", day(1, 2), -0.125),
            ("c", "ACCEPTED ", day(1, 10), 50.0),
            ("d", "ACCEPTED", None, 50.0),
        )
    )
    assert_rows_equal(
        analytics.user_value_scores(spark, data_dir),
        [("a", 1, 2, 26, 2, 4, 4), ("b", 1, 1, 0, 2, 1, 2), ("c", 8, 1, -13, 1, 1, 1)],
    )


def test_price_outliers_require_ten_prices_and_over_tenfold_deviation_from_median(
    spark, data_folder
):
    large_sample = [
        0.25,
        0.3,
        2.0,
        2.0,
        2.0,
        4.0,
        4.0,
        4.0,
        30.0,
        30.5,
        0.0,
        -90.0,
        None,
    ]
    small_sample = [*[1.0] * 8, 500.0, 0.0]
    prices = [
        *(("enough", p) for p in large_sample),
        *(("too few", p) for p in small_sample),
    ]
    data_dir = data_folder(
        items=rows("barcode final_price", *prices, *(("", p) for p in large_sample))
    )
    assert_rows_equal(
        quality.price_outliers(spark, data_dir).drop("item_id"),
        [("enough", 0.25, 3.0, 10), ("enough", 30.5, 3.0, 10)],
    )


def test_duplicate_receipts_match_on_line_items_and_link_users_into_rings(
    spark, data_folder
):
    baskets = {"r1": "aab", "r2": "aba", "r3": "baa", "r4": "abb", "r5": "bab"}
    baskets |= {"r6": "ab", "r7": "ab", "r8": "ccc", "r9": "ccc"}
    user_ids = ["u", "v", None, "v", "w", "x", "y", "z", "z"]
    scan_dates = [None, day(2), day(2), *[day(3)] * 6]
    receipts = rows(
        "receipt_id user_id scanned_date", *zip(baskets, user_ids, scan_dates)
    )
    data_dir = data_folder(
        receipts=[
            {**row, "purchase_date": day(1), "total_spent": 5.0} for row in receipts
        ],
        items=make_item_rows(
            *(
                (receipt_id, barcode, None, 1)
                for receipt_id in baskets
                for barcode in baskets[receipt_id]
            )
        ),
    )
    assert_rows_equal(
        quality.duplicate_receipt_submissions(spark, data_dir),
        [
            ("r1", "r2", 3, False, None),
            ("r3", "r2", 3, False, None),
            ("r5", "r4", 2, False, None),
            ("r9", "r8", 2, True, None),
        ],
    )
    assert_rows_equal(
        quality.receipt_sharing_rings(spark, data_dir),
        [(user_id, "u", 3, 2) for user_id in "uvw"],
    )


def test_fact_table_emits_one_row_per_brand_match_and_keeps_unmatched_items(
    spark, data_folder
):
    data_dir = data_folder(
        users=rows("user_id state", ("u", "wi")),
        brands=rows(
            "brand_id barcode name",
            ("b", "1", "Oak"),
            ("c", "1", None),
            ("d", None, "X"),
        ),
        receipts=rows(
            "receipt_id user_id status purchase_date",
            ("r", "u", "ok", day(2)),
            ("s", "U", None, None),
        ),
        items=make_item_rows(
            ("r", "1", 1.5, 2), ("s", None, 1.0, None), ("no receipt", "1", 1.0, 1)
        ),
    )
    assert_rows_equal(
        jobs.purchase_fact_table(spark, data_dir).drop("item_id"),
        [
            ("r", "b", "Oak", 2, "u", True, "wi", "OK", "2024-02", 3.0),
            ("r", "c", None, 2, "u", True, "wi", "OK", "2024-02", 3.0),
            ("s", None, None, 0, "U", False, None, None, None, None),
        ],
    )


def test_ledger_groups_by_calendar_day_and_cohorts_by_calendar_month(
    spark, data_folder
):
    data_dir = data_folder(
        users=rows(
            "user_id created_date",
            ("u", day(1, 31)),
            ("idle", day(1)),
            ("undated", None),
        ),
        receipts=rows(
            "user_id scanned_date points_awarded_date points_earned bonus_points_earned",
            ("u", day(2), day(2), 5.0, 2),
            ("u", day(2, 29), day(2), None, None),
            ("u", day(1), day(3), -1.5, None),
            ("u", date(2023, 12, 31), None, 99.0, 9),
            (None, day(2), day(2), 99.0, 9),
        ),
    )
    assert_rows_equal(
        analytics.user_points_ledger(spark, data_dir),
        [("u", day(2), 2, 5.0, 2, 5.0), ("u", day(3), 1, -1.5, 0, 3.5)],
    )
    assert_rows_equal(
        analytics.signup_cohort_retention(spark, data_dir),
        [("2024-01", 0, 2, 1, 1, 0.5), ("2024-01", 1, 2, 1, 2, 0.5)],
    )


def test_same_day_purchases_do_not_count_as_repeat_purchases(spark, data_folder):
    purchases = zip("01234", "uuuvv", [day(1), day(1, 2), day(1, 6), day(1), day(1)])
    data_dir = data_folder(
        brands=rows(
            "barcode name", ("1", "Oak"), ("1", "Oak"), ("1", None), ("2", "Elm")
        ),
        receipts=rows("receipt_id user_id purchase_date", *purchases),
        items=rows(
            "receipt_id barcode", *((str(n), "1") for n in range(5)), ("0", "2")
        ),
    )
    assert_rows_equal(
        analytics.brand_repeat_buyers(spark, data_dir),
        [("Oak", 2, 1, 0.5, 2.5), ("Elm", 1, 0, 0.0, None)],
    )


def test_totals_reconcile_within_half_a_cent_and_equal_dates_are_valid(
    spark, data_folder
):
    data_dir = data_folder(
        users=rows("user_id created_date", ("u", day(1, 5))),
        receipts=rows(
            "receipt_id total_spent item_count user_id purchase_date scanned_date",
            ("near", 3.004, 2, "u", day(1, 5), day(1, 5)),
            ("off", 3.01, 0, "u", day(1, 4), day(1, 3)),
            ("unknown", 3.0, None, "stranger", None, day(1)),
            ("empty", 0.0, 0, None, None, None),
        ),
        items=make_item_rows(
            ("near", "", 1.5, 2), ("off", "", 1.5, 2), ("unknown", "", None, 1)
        ),
    )
    assert_rows_equal(
        quality.receipt_total_reconciliation(spark, data_dir),
        [
            ("near", 1, 3.0, 2, "match", "match"),
            ("off", 1, 3.0, 2, "differs", "differs"),
            ("unknown", 1, 0.0, 1, "unknown", "unknown"),
            ("empty", 0, 0.0, 0, "no_items", "no_items"),
        ],
    )
    assert_rows_equal(
        quality.receipt_date_violations(spark, data_dir),
        [("off", "scanned_before_purchase", 1), ("off", "scanned_before_signup", 2)],
    )


def test_distinguishes_shared_missing_and_unmatched_barcodes(spark, data_folder):
    barcode_descriptions = [
        ("1", "Tea"),
        ("1", " TEA"),
        ("9", "tea"),
        ("9", "Oats"),
        ("8", "oats"),
    ]
    barcode_descriptions += [("", "tea "), (None, "OATS")]
    data_dir = data_folder(
        brands=rows(
            "barcode name",
            ("1", "Oak"),
            ("1", "Oak"),
            ("1", None),
            ("", "A"),
            ("", "B"),
        ),
        receipts=rows("receipt_id", ("r",)),
        items=[
            {**make_item_rows(("r", barcode, 1.0, 2))[0], "description": text}
            for barcode, text in barcode_descriptions
        ],
    )
    assert_rows_equal(
        quality.shared_barcodes(spark, data_dir),
        [("1", 3, 1, 2, 4.0, 8.0), ("", 2, 2, 1, 2.0, 2.0)],
    )
    assert_rows_equal(
        quality.brand_match_rate(spark, data_dir),
        [(None, 7, 2, 2, 3, 2 / 7, 14.0, 4.0)],
    )
    assert_rows_equal(
        quality.top_unmatched_barcodes(spark, data_dir),
        [("9", 2, 1, 4.0, "Oats"), ("8", 1, 1, 2.0, "oats")],
    )
    assert_rows_equal(
        quality.recover_missing_barcodes(spark, data_dir), [("items-00005", "1", 2, 3)]
    )


def test_misread_barcodes_match_at_levenshtein_distance_one_in_code_points(
    spark, data_folder
):
    item_barcodes = [
        "0012",
        "0013",
        "0013",
        "012",
        "001",
        "0021",
        "00012",
        "x😀",
        "xyz",
        "6",
        "",
    ]
    data_dir = data_folder(
        brands=[
            {"barcode": code}
            for code in ["0012", "0012", "0013", "0014", "xé", "7", "8", ""]
        ],
        items=make_item_rows(
            *((None, barcode, 1.5, 2) for barcode in item_barcodes),
            (None, "012", None, 1),
        ),
    )
    assert_rows_equal(
        quality.match_misread_barcodes(spark, data_dir),
        [
            ("012", 1, "0012", 2, 3.0),
            ("001", 3, "0013", 1, 3.0),
            ("00012", 1, "0012", 1, 3.0),
            ("x😀", 1, "xé", 1, 3.0),
            ("6", 2, "7", 1, 3.0),
        ],
    )


def test_price_index_compares_only_consecutive_months(spark, data_folder):
    prices = [
        ("1", "a", 1.0),
        ("1", "a", 3.0),
        ("1", "b", 1.0),
        ("2", "a", 16.0),
        ("2", "b", 0.5),
    ]
    prices += [("2", "b", 0.0), ("2", "c", 9.0), ("4", "a", 99.0)]
    data_dir = data_folder(
        brands=rows(
            "barcode category", ("a", None), ("a", "Later"), ("b", None), ("c", "Tea")
        ),
        receipts=rows(
            "receipt_id scanned_date", *((str(n), day(n)) for n in (1, 2, 4))
        ),
        items=rows("receipt_id barcode final_price", *prices),
    )
    assert_rows_equal(
        analytics.category_price_index(spark, data_dir),
        [
            (None, "2024-01", 2, 0, None, 100.0),
            (None, "2024-02", 2, 2, 2.0, 200.0),
            (None, "2024-04", 1, 0, None, 200.0),
            ("Tea", "2024-02", 1, 0, None, 100.0),
        ],
    )


def test_drift_is_flagged_only_above_distance_threshold(spark, data_folder):
    data_dir = data_folder(
        receipts=rows(
            "total_spent status points_earned",
            *((float(n), "ok", float("nan")) for n in range(10)),
        ),
        raw_receipts=[
            make_receipt(
                "r", totalSpent=n + 1, rewardsReceiptStatus="OK" if n < 2 else "ok"
            )
            for n in range(10)
        ],
    )
    drift_df = quality.export_drift_check(spark, data_dir).drop("table_name")
    assert_rows_equal(
        drift_df.filter(
            "column_name IN ('total_spent', 'status', 'points_earned', 'barcode')"
        ),
        [
            ("total_spent", 10, 10, 0, 0, 0.1, False),
            ("status", 10, 10, 0, 0, 0.2, True),
            ("points_earned", 0, 10, 10, 0, None, False),
            ("barcode", 0, 0, 0, 0, None, False),
        ],
    )
