from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.llm.support import NO_COALESCE_CONF, documents, assign_sparse_ids
from tests.support import assert_rows_equal, session_settings
from tillroll.llm.ordering import with_next_value, with_row_numbers, with_prefix_sums
from tillroll.sources.scratch import Intermediates


@pytest.mark.parametrize("n_rows", [0, 1, 2, 900])
def test_next_value_comes_from_following_row_and_wraps_around(spark, n_rows):
    rows = list(assign_sparse_ids(map(str, range(n_rows))).items())
    expected = [(*row, rows[(index + 1) % n_rows][1]) for index, row in enumerate(rows)]
    docs = documents(spark, reversed(rows)).select("doc_id", "text")
    assert_rows_equal(with_next_value(docs, "doc_id", "text", "next"), expected)


def test_row_numbers_preserve_sort_order_after_parquet_round_trip(spark, tmp_path):
    # Later files are larger, so Spark reads them first.
    sorted_df = spark.range(400, numPartitions=12).selectExpr(
        "id", "repeat('filler', id) AS text"
    )
    sorted_df.write.parquet(str(tmp_path / "sorted"), compression="none")
    for df in (sorted_df, spark.read.parquet(str(tmp_path / "sorted"))):
        assert_rows_equal(
            with_row_numbers(df.select("id"), "number"), enumerate(range(400))
        )


def test_prefix_sums_accumulate_across_range_partitions(spark):
    values = {"sum": col("id") % 7, "rank": lit(1)}
    expected_sums = [0, *accumulate(n % 7 for n in range(499, 0, -1))]
    with session_settings(spark, NO_COALESCE_CONF), Intermediates() as scratch:
        result_df = with_prefix_sums(spark.range(500), [desc("id")], values, scratch)
        assert_rows_equal(
            result_df,
            [(499 - rank, total, rank) for rank, total in enumerate(expected_sums)],
        )
