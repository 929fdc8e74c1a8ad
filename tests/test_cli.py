import json
import re

import pytest

from tests.support import assert_rows_equal
from tests.worked_example import DOCUMENTS, make_receipt, write_lines
from tillroll.cli import main
from tillroll.quality.checks import read_findings
from tillroll.registry import all_queries
from tillroll.streaming.loading import ReceiptUpsert


@pytest.fixture
def export_options(tmp_path) -> list[str]:
    return [
        f"--{source}={write_lines(tmp_path / f'{source}.json', documents)}"
        for source, documents in DOCUMENTS.items()
    ]


def test_run_validate_merge_and_query_commands(
    spark, warehouse, export_options, tmp_path, capsys
):
    warehouse_option = f"--warehouse={warehouse.root}"
    for _ in range(2):
        assert (
            main(["run", warehouse_option, *export_options, f"--out={tmp_path}/texts"])
            == 0
        )
        assert "  Birch — $52.00\n" in capsys.readouterr().out
    assert main(["validate", warehouse_option, f"--out={tmp_path}/rows"]) == 0
    assert_rows_equal(
        read_findings(spark, f"{tmp_path}/rows")["top_brand_by_spend"],
        [("Birch", 52.0)],
    )

    late_export = write_lines(
        tmp_path / "late.json", [make_receipt("r9", {"barcode": "300"})]
    )
    assert main(["merge", warehouse_option, "receipts", late_export]) == 0
    assert (
        main(
            ["query", "top_brands_by_receipts", warehouse.root, f"--out={tmp_path}/top"]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/top"),
        [("Acorn", 3), ("Cedar", 3), ("Birch", 2)],
    )


def test_drift_update_mend_and_stale_commands(
    warehouse, export_options, tmp_path, capsys
):
    warehouse_option = f"--warehouse={warehouse.root}"
    assert main(["load", warehouse_option, *export_options]) == 0
    late_receipts = [
        make_receipt("r9", {"barcode": "300", "finalPrice": 70}, userId="u1")
    ]
    assert (
        main(
            [
                "drift",
                warehouse_option,
                write_lines(tmp_path / "receipts.json", late_receipts),
            ]
        )
        == 1
    )
    capsys.readouterr()
    assert main(["update", warehouse_option, *export_options]) == 0
    assert re.search(r"5\| *Cedar\|.*after\| *NULL\| *79.0", capsys.readouterr().out)
    assert main(["mend", warehouse_option]) == 0
    assert re.search(r"users\| *mended\| *2", capsys.readouterr().out)
    assert main(["stale", warehouse_option]) == 0
    assert capsys.readouterr().out.splitlines() == warehouse.stale_folders() != []


def test_upsert_prefers_later_export_on_tie_and_ignores_redelivery(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    target_dir = str(tmp_path / "target")
    first_export = write_lines(
        tmp_path / "1.json", [{}, make_receipt("r", totalSpent=1)]
    )
    second_export = write_lines(tmp_path / "2.json", [make_receipt("r", totalSpent=2)])
    for export_number, export in [
        (2, second_export),
        (1, first_export),
        (2, second_export),
    ]:
        assert main(["land", export, landing_dir, f"--number={export_number}"]) == 0
    assert main(["stream", "receipts", landing_dir, target_dir]) == 0
    receipts_df = ReceiptUpsert(spark, target_dir).receipts.read()
    assert_rows_equal(receipts_df.select("total_spent", "version_count"), [(2.0, 2)])


def test_failures_return_exit_code_1(warehouse, export_options, tmp_path):
    warehouse_option = f"--warehouse={warehouse.root}"
    write_lines(tmp_path / "users.json", ["a made-up line that is not JSON"])
    assert main(["run", "--strict", warehouse_option, *export_options]) == 1
    assert warehouse.release() == 0
    assert main(["validate", warehouse_option]) == 1

    (tmp_path / "checks.json").write_text(
        json.dumps({"all users": "SELECT * FROM users"})
    )
    assert main(["check", warehouse_option, str(tmp_path / "checks.json")]) == 1


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
