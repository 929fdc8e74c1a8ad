"""Read the app's JSON Lines exports as numbered lines: ``(line_no, line_text)``.

An export is either a set of text files or a Parquet table of lines archived in a data folder.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    xxhash64,
)

from tillroll.operators.joins import join_dimension
from tillroll.operators.sizing import repartition_for_cores
from tillroll.session import run_in_parallel
from tillroll.sources.scratch import materialize

SOURCES = ("users", "brands", "receipts")
LINE_SCHEMA = "line_no bigint, line_text string"

# At 16 bytes per block offset, this broadcast limit can number a petabyte without a shuffle.
MAX_OFFSET_BYTES = 128 << 20
# Up to this many block offsets are inlined as literals, which avoids a join on every read.
MAX_INLINED_OFFSETS = 100

# A DataFrame of numbered lines, or the path to JSON Lines files.
Export = DataFrame | str
Exports = Mapping[str, Export]
Transform = Callable[[DataFrame], DataFrame]


def read_json_lines(
    spark: SparkSession,
    path: str,
    transform: Transform = lambda lines: lines,
    stage: Transform = materialize,
) -> DataFrame:
    """Read a UTF-8 file, or a folder of files in name order, and number its lines from 1.

    The files are scanned once, and only the output of ``transform`` is staged. It must keep every
    row and pass ``line_no`` through unused, since that is still a position within a file block.
    A running total of block line counts then converts positions to line numbers without a sort.
    """
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("row_id"),
    )
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(position, "value")
        .toDF("line_no", "line_text")
    )
    # Block size depends on the available executors, so a second scan could split files differently.
    staged_lines = stage(transform(repartition_for_cores(lines, "line_no")))

    block_stats = staged_lines.groupBy("line_no.file", "line_no.start").agg(
        count("*").alias("line_count"), F.max("line_no.row_id").alias("last_row_id")
    )
    last_line_no = F.sum("line_count").over(
        Window.orderBy(_natural_sort_key("file"), "file", "start")
    )
    offsets = block_stats.select(
        xxhash64("file", "start").alias("_block"),
        (last_line_no - col("last_row_id")).alias("_shift"),
    )
    keyed_lines = staged_lines.withColumn(
        "_block", xxhash64("line_no.file", "line_no.start")
    )
    offset_rows = offsets.take(MAX_INLINED_OFFSETS + 1)
    if len(offset_rows) <= MAX_INLINED_OFFSETS:
        offset_map = create_map(*(lit(value) for row in offset_rows for value in row))
        keyed_lines = keyed_lines.withColumn(
            "_shift", offset_map.cast("map<bigint, bigint>")[col("_block")]
        )
    else:
        keyed_lines = join_dimension(
            keyed_lines,
            stage(offsets),
            "_block",
            spread_by="line_no",
            broadcast_up_to=MAX_OFFSET_BYTES,
        )
    line_no = col("line_no.row_id") + col("_shift")
    return keyed_lines.withColumn("line_no", line_no).select(staged_lines.columns)


def read_archived_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the lines of one export from its archive table in a data folder."""
    return repartition_for_cores(_read_archive(spark, data_dir, source), "line_no")


def read_archived_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read all three archived exports from a data folder."""
    return {source: read_archived_lines(spark, data_dir, source) for source in SOURCES}


def restore_exports(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, str]:
    """Write a data folder's archived exports back to JSON Lines files and return their paths."""

    def restore_export(source: str) -> str:
        path = f"{output_dir}/{source}.json"
        _read_archive(spark, data_dir, source).orderBy("line_no").select(
            "line_text"
        ).write.text(path)
        return path

    return run_in_parallel(spark, restore_export, SOURCES)


def _read_archive(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/raw_{source}.parquet")


def _natural_sort_key(column_name: str) -> Column:
    """Build a sort key that orders ``part-9`` before ``part-10`` by zero-padding numbers."""
    padded = regexp_replace(column_name, r"(\d+)", "0" * 20 + "$1")
    return regexp_replace(padded, r"0*(\d{20})", "$1")
