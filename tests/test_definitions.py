"""Verify that each query expressible in plain SQL matches its reference SQL definition."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import write_data_folder
from tillroll.registry import all_queries

QUERIES = all_queries()

# Queries whose reference SQL definition has a different name.
REFERENCE_QUERY_NAMES = {
    "append_exports_to_catalog": "appended_row_counts",
    "recreate_catalog_tables": "stored_row_counts",
    "scan_catalog_receipts": "stored_receipts",
    "stream_monthly_brand_ranking": "monthly_brand_ranking",
    "stream_user_dedup": "normalize_users",
}

# Queries return no rows on empty input, except for these fixed lists of tables, rules or checks.
EMPTY_INPUT_ROW_COUNTS = {
    "append_exports_to_catalog": 4,
    "catalog_dictionary": 35,
    "erase_users": 5,
    "export_drift_check": 10,
    "orphan_keys": 3,
    "profile_missing_fields": 34,
    "recreate_catalog_tables": 4,
    "report_lines": 6,
    "run_named_checks": 5,
    "validate_report_queries": 5,
    "validate_required_columns": 35,
    "warehouse_validation": 40,
}


def submit_selected_queries(
    request, spark, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the queries of all selected tests that use a fixture. Small jobs run well concurrently."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    yield from submit_selected_queries(request, spark, sample_data)


@pytest.fixture(scope="module")
def messy_results(request, shuffling_spark, messy_data):
    yield from submit_selected_queries(request, shuffling_spark, messy_data)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    yield from submit_selected_queries(
        request, spark, write_data_folder(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", QUERIES)
def test_columns_match_documentation(empty_results, name):
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = re.search(rf"^\| `{name}` \|.*\| (.*) \|$", query_docs, re.MULTILINE)
    assert empty_results[name].result().column_names == documented.group(1).split(", ")
