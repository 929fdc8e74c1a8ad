import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, session_settings
from tillroll.sources.exports import read_json_lines


@pytest.mark.parametrize("block_bytes", ["500", "80"])
def test_line_numbers_are_independent_of_partition_size(spark, tmp_path, block_bytes):
    lines = [
        "" if number % 7 == 0 else f"é{number}" * (number % 9) for number in range(600)
    ]
    path = tmp_path / "export.json"
    path.write_text("\n".join(lines), encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert_rows_equal(read_json_lines(spark, str(path)), enumerate(lines, start=1))


def test_folder_is_read_in_natural_sort_order(shuffling_spark, tmp_path):
    (tmp_path / "part-10.json").write_text("e\n" * 3)
    (tmp_path / "part-9.json.gz").write_bytes(gzip.compress(b"c\nd\n"))
    (tmp_path / "part-2.json").write_text("")
    (tmp_path / "part-1.json").write_text("a\nb")
    assert_rows_equal(
        read_json_lines(shuffling_spark, str(tmp_path)), enumerate("abcdeee", start=1)
    )


def test_unsplittable_file_is_parsed_on_all_cores(spark, tmp_path):
    rng = random.Random(0)
    lines = [rng.randbytes(500).hex() for _ in range(3000)]
    (tmp_path / "export.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    lines_df = read_json_lines(
        spark, str(tmp_path), lambda df: df.withColumn("task", spark_partition_id())
    )
    assert (
        lines_df.select("task").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert_rows_equal(lines_df.drop("task"), enumerate(lines, start=1))


def test_splits_only_on_line_feed_and_strips_byte_order_mark(spark, tmp_path):
    path = tmp_path / "export.json"
    path.write_bytes('\ufeff{\r}\r\n"a\u2028b"\n'.encode())
    assert_rows_equal(
        read_json_lines(spark, str(path)), [(1, "{\r}\r"), (2, '"a\u2028b"')]
    )
