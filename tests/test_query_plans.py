"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from tests.support import get_executed_plan
from tillroll.registry import all_queries
from tillroll.reports import brands, breakdowns
from tillroll.sources.data_folder import read_tables

QUERIES = all_queries()
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]
SHUFFLE_KEYS_PATTERN = r"Exchange hashpartitioning\((.*), \d+\)"


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, sample_data, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_data))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    ("name", "exports"),
    [("first_receipt_lines", 1), ("explode_items", 1), ("profile_missing_fields", 3)],
)
def test_each_line_is_parsed_once(spark, sample_data, name, exports):
    assert (
        get_executed_plan(QUERIES[name](spark, sample_data)).count("parseJson(")
        == exports
    )


def test_exploding_items_needs_no_shuffle(spark, sample_data):
    assert "Exchange" not in get_executed_plan(
        QUERIES["explode_items"](spark, sample_data)
    )


def test_report_prunes_unused_columns(spark, sample_data):
    plan = get_executed_plan(QUERIES["top_brands_by_receipts"](spark, sample_data))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "receipt_id:string",
        "receipt_id:string,barcode:string",
        "barcode:string,name:string",
    }
    assert "TakeOrderedAndProject" in plan


def test_quality_filter_is_pushed_down(spark, sample_data):
    plan = get_executed_plan(QUERIES["bad_items_per_receipt"](spark, sample_data))
    assert "PushedFilters: [Or(Or(IsNull(barcode),EqualTo(barcode,))" in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_brands_current_month", "GreaterThanOrEqual(scanned_date,2024-03-01)"),
        ("brand_month_over_month", "GreaterThanOrEqual(scanned_date,2024-02-01)"),
        ("new_user_top_spend", "GreaterThanOrEqual(created_date,2023-09-30)"),
    ],
)
def test_date_filters_are_pushed_down(spark, sample_data, name, pushed):
    assert pushed in get_executed_plan(
        QUERIES[name](spark, sample_data, as_of=date(2024, 3, 31))
    )


def test_large_items_table_is_shuffled_once_for_join_and_distinct_count(
    spark, sample_data
):
    receipts_df = spark.range(10**7).selectExpr("string(id) AS receipt_id")
    items_df = spark.range(10**7).selectExpr(
        "string(id) AS item_id",
        "string(id div 5) AS receipt_id",
        "string(id % 99) AS barcode",
        "1.5D AS final_price",
        "1 AS quantity_purchased",
    )
    tables = read_tables(spark, sample_data).replacing(
        receipts=receipts_df, items=items_df
    )
    plan = get_executed_plan(brands.top_brands_by_receipts(tables))
    shuffle_keys = [
        re.sub(r"#\d+", "", keys) for keys in re.findall(SHUFFLE_KEYS_PATTERN, plan)
    ]
    assert sorted(shuffle_keys) == ["barcode, name", "name", "receipt_id", "receipt_id"]


@pytest.mark.parametrize(("item_count", "tasks"), [(5_000_000, 10), (15_000_000, 30)])
def test_rollup_partition_count_scales_with_item_count(
    spark, sample_data, item_count, tasks
):
    receipts_df = spark.range(item_count // 5).selectExpr("string(id) AS receipt_id")
    items_df = spark.range(item_count).selectExpr(
        "string(id) AS item_id",
        "string(id div 5) AS receipt_id",
        "string(id % 99) AS barcode",
        "1.5D AS final_price",
        "1 AS quantity_purchased",
    )
    tables = read_tables(spark, sample_data).replacing(
        receipts=receipts_df, items=items_df
    )
    plan = re.sub(
        r"#\d+", "", get_executed_plan(breakdowns.category_spend_rollup(tables))
    )
    assert set(re.findall(r"hashpartitioning\(receipt_id, (\d+)\)", plan)) == {
        str(tasks)
    }
    assert "keys=[receipt_id, category" not in plan
