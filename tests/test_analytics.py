"""Test analytics with no plain SQL equivalent: approximation error bounds and PageRank scores."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    run_reference_query,
    run_sql,
    session_settings,
    collect_tuples,
)
from tillroll.analytics import queries, sketches


@pytest.fixture(params=["sample_data", "messy_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_brand_reach_is_close_to_exact_counts(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        """
        SELECT name, coalesce(strftime(scanned_date, '%Y-%m'), 'all'),
            count(DISTINCT receipt_id), count(DISTINCT user_id)
        FROM receipts JOIN receipt_items USING (receipt_id) JOIN brands USING (barcode)
        WHERE scanned_date IS NOT NULL
        GROUP BY name, ROLLUP (strftime(scanned_date, '%Y-%m'))
        """,
    )
    exact_counts = {row[:2]: row[2:] for row in collect_tuples(exact_table)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_brand_reach(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, expected in exact_counts.items():
        assert estimates[group_key] == pytest.approx(expected, rel=0.05)


def test_approx_percentiles_are_within_rank_error_bounds(spark):
    receipts_df = spark.range(200_000).selectExpr(
        "array('accepted', 'ACCEPTED', 'ACCEPTED ', NULL)[id % 4] AS status",
        "double(nullif(pmod(hash(id), 50000), 7) - 100) AS total_spent",
    )
    totals_by_status = defaultdict(list)
    for status, total in collect_tuples(
        receipts_df.dropna(subset="total_spent").orderBy("total_spent")
    ):
        totals_by_status[status and status.upper()].append(total)

    estimates = collect_tuples(sketches.estimate_spend_quantiles(receipts_df))
    assert len(estimates) == 3 * len(sketches.SPEND_PERCENTILES)
    for status, percentile, count, spend in estimates:
        values = totals_by_status[status]
        assert count == len(values) and spend in values
        assert bisect_left(values, spend) <= (percentile / 100 + 0.001) * count
        assert bisect_right(values, spend) >= (percentile / 100 - 0.001) * count


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_finds_frequent_barcodes_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, adaptive
):
    spark.range(400_000).selectExpr("""
        CASE
            WHEN id % 4 = 0 THEN array('', NULL)[id % 8 div 4]
            WHEN id % 4 = 1 THEN 'hot'
            WHEN id % 640 = 2 THEN 'just frequent'
            WHEN id % 1400 = 3 THEN 'just rare'
            ELSE string(id)
        END AS barcode
        """).write.parquet(str(tmp_path / "items"))
    settings = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, settings):
        actual_rows = collect_tuples(
            sketches.find_frequent_barcodes(spark.read.parquet(str(tmp_path / "items")))
        )
    assert {barcode: (count, total) for barcode, count, total in actual_rows} == {
        "hot": (pytest.approx(100_000, abs=150), 300_000),
        "just frequent": (pytest.approx(625, abs=150), 300_000),
    }


def test_copurchase_rank_matches_power_iteration(spark, sample_data):
    receipt_ids, brand_names = zip(*run_reference_query("basket_entries", sample_data))
    _, receipt_indexes = np.unique(receipt_ids, return_inverse=True)
    nodes, brand_indexes = np.unique(
        np.array(brand_names, dtype=object), return_inverse=True
    )
    baskets = np.zeros((receipt_indexes.max() + 1, len(nodes)))
    baskets[receipt_indexes, brand_indexes] = 1
    weights = baskets.T @ baskets
    np.fill_diagonal(weights, 0)

    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    expected = zip(nodes, (weights > 0).sum(axis=1).tolist(), scores.tolist())
    assert_rows_equal(queries.brand_copurchase_rank(spark, sample_data), expected)
