from tests.support import collect_tuples
from tillroll.quality import checks
from tillroll.quality.queries import run_named_checks


def test_standard_checks_flag_only_violating_rows(spark, data_folder):
    data_dir = data_folder(
        receipts=[
            {"receipt_id": "paid", "status": "rejected", "points_earned": 0.5},
            {"receipt_id": "padded", "status": "REJECTED ", "points_earned": 5.0},
            {"receipt_id": "unpaid", "status": "REJECTED", "points_earned": 0.0},
            {"receipt_id": "unknown", "status": "REJECTED"},
        ],
        items=[
            {"receipt_id": "paid", "final_price": -0.01},
            {"receipt_id": "PADDED", "final_price": 0.0},
            {"receipt_id": None, "final_price": -2.0},
            {"receipt_id": "paid"},
        ],
    )
    assert collect_tuples(run_named_checks(spark, data_dir).drop("error_text")) == [
        ("negative_prices", "has_rows", 2),
        ("repeated_receipt_ids", "empty", 0),
        ("missing_store", "failed", None),
        ("receipts_without_items", "has_rows", 3),
        ("points_on_rejected", "has_rows", 1),
    ]
