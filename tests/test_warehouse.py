from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_rows_equal
from tillroll.session import default_settings, create_small_dataframe
from tillroll.sources import files, scratch
from tillroll.sources.data_folder import read_tables, list_table_folders
from tillroll.sources.runs import get_latest_run, new_run
from tillroll.sources.warehouse import MissingTableError, PartitionedWrite


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(9).select(
        raise_error(lit("disk full")).cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace({"a": spark.range(5), "b": failing_df})
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (1, 2)


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    warehouse.replace({"users": spark.range(3), "other": spark.range(1)})
    previous_snapshot = warehouse.tables()
    assert warehouse.replace({"users": warehouse.read("users").filter("id > 0")}) == {
        "users": 2
    }
    assert_rows_equal(warehouse.read("users"), [(1,), (2,)])
    assert warehouse.read("other").count() == 1
    assert previous_snapshot.users.count() == 3


def test_append_matches_columns_by_name_and_skips_empty_input(spark, warehouse):
    warehouse.replace(
        {"t": create_small_dataframe(spark, [("x", "y")], "a string, b string")}
    )
    reordered_df = create_small_dataframe(
        spark, [("b", "unused", "a")], "b string, c string, a string"
    )
    assert warehouse.append({"t": reordered_df}) == {"t": 1}
    paths_before = set(Path(warehouse.root).rglob("*"))
    assert warehouse.append({"t": reordered_df.limit(0)}) == {"t": 0}
    assert set(Path(warehouse.root).rglob("*")) == paths_before
    assert_rows_equal(warehouse.read("t"), [("x", "y"), ("a", "b")])


def test_partitioned_table_preserves_types_column_order_and_null_partition(
    spark, warehouse
):
    rows = [("007", date(1, 1, 1)), (None, date(9999, 12, 31))]
    warehouse.replace(
        {
            "t": PartitionedWrite(
                create_small_dataframe(spark, rows, "part string, day date"), "part"
            )
        }
    )
    assert_rows_equal(warehouse.read("t"), rows)
    assert Path(warehouse.folders("t")[0]).name == "part=007"


def test_replace_overwrites_only_listed_and_incoming_partitions(spark, warehouse):
    def make_writes(rows, partitions=None):
        return {
            "t": PartitionedWrite(
                create_small_dataframe(spark, rows, "part string, n int"),
                "part",
                partitions,
            )
        }

    warehouse.replace(
        make_writes([("stays", 1), ("changes", 1), ("empties", 1), (None, 1)])
    )
    warehouse.replace(
        make_writes([("changes", 2), ("new", 2)], partitions=["empties", None])
    )
    assert_rows_equal(warehouse.read("t"), [("stays", 1), ("changes", 2), ("new", 2)])
    assert len(warehouse.stale_folders()) == 3


def test_append_to_adopted_table_leaves_source_unchanged(spark, warehouse, data_folder):
    source_dir = data_folder(users=[{"user_id": "stored"}])
    warehouse.adopt({"users": list_table_folders(spark, source_dir, "users")})
    warehouse.append(
        {"users": warehouse.read("users").withColumn("user_id", lit("added"))}
    )
    assert_rows_equal(
        warehouse.read("users").select("user_id"), [("stored",), ("added",)]
    )
    assert_rows_equal(
        read_tables(spark, source_dir).users.select("user_id"), [("stored",)]
    )


def test_only_folders_unreferenced_by_retained_releases_are_stale(
    spark, warehouse, stopped_before_release
):
    warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    replaced_folders = warehouse.folders("a")
    warehouse.replace({"a": spark.range(2)})
    assert warehouse.stale_folders() == replaced_folders
    stopped_before_release(lambda: warehouse.replace({"b": spark.range(3)}))
    assert warehouse.stale_folders(keep_releases=5) == []
    warehouse.replace({"b": spark.range(3)})
    assert len(warehouse.stale_folders(keep_releases=5)) == 1


def test_reading_missing_table_raises(warehouse):
    assert "t" not in warehouse
    with pytest.raises(MissingTableError):
        warehouse.read("t")


def test_second_writer_cannot_overwrite_release(spark, tmp_path):
    path = str(tmp_path / "00000001.json")
    files.create_text(spark, path, "first é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first é"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = scratch.make_scratch_path(spark, "job")
    assert scratch_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_path != scratch.make_scratch_path(spark, "job")


def test_default_settings_respect_explicit_config_and_are_unset_on_exit(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "3"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == ["8", "3"]
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_intermediate_tables_are_deleted_on_release_or_exit_unless_retained(spark):
    def exists_on_disk(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    with scratch.Intermediates() as intermediates:
        released_df, temp_df, retained_df = (
            intermediates.table(spark.range(1)) for _ in range(3)
        )
        intermediates.release(released_df)
        intermediates.keep(retained_df)
        assert [*map(exists_on_disk, (released_df, temp_df, retained_df))] == [
            False,
            True,
            True,
        ]
    assert [*map(exists_on_disk, (released_df, temp_df, retained_df))] == [
        False,
        False,
        True,
    ]


def test_get_latest_run_ignores_failed_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, str(tmp_path))
    with new_run(spark, str(tmp_path)) as first_run:
        pass
    with pytest.raises(OSError), new_run(spark, str(tmp_path)) as failed_run:
        raise OSError("stopped for the test")
    assert get_latest_run(spark, str(tmp_path)) == first_run
    with new_run(spark, str(tmp_path)) as third_run:
        assert third_run not in (first_run, failed_run)
    assert get_latest_run(spark, str(tmp_path)) == third_run
