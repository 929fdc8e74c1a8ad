"""Globally ordered window functions that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    lead,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

RANGES_PER_PARTITION = 16
MAX_BROADCAST_FILE_BYTES = 64 << 20


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    scratch: Intermediates,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``. ``order_by`` must have no ties.

    Rows are range-partitioned and summed within each partition. Only the partition totals, one row
    per shuffle partition, go to a single task. The result depends on tables in ``scratch``.
    """

    def exclusive_sum(value: Column, window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(running_window) - value

    partitioned = scratch.table(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    global_window = Window.orderBy("_range")
    offsets = scratch.table(
        totals.withColumns({n: exclusive_sum(col(n), global_window) for n in values})
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    return join_dimension(
        partitioned, offsets, "_range", spread_by=df.columns[0]
    ).select(
        *df.columns,
        *(
            (col(name) + exclusive_sum(value, partition_window)).alias(name)
            for name, value in values.items()
        ),
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add zero-based row numbers to a sorted DataFrame without shuffling its rows.

    Spark reads Parquet files in order of size, so row numbers are derived from file paths and row
    indexes. Input that is not read directly from Parquet is materialized first.
    """
    metadata_cols = {
        "_part": col("_metadata.file_path"),
        "_row": col("_metadata.row_index"),
    }
    try:
        indexed = df.withColumns(metadata_cols)
    except AnalysisException:
        indexed = materialize(df).withColumns(metadata_cols)
    row_counts = indexed.groupBy("_part").agg((F.max("_row") + 1).alias("_size"))
    with Intermediates() as scratch:
        prefix_sums = with_prefix_sums(
            row_counts, ["_part"], {"_before": col("_size")}, scratch
        )
        file_offsets = materialize(prefix_sums.drop("_size"))
    joined = join_dimension(
        indexed,
        file_offsets,
        "_part",
        spread_by="_row",
        broadcast_up_to=MAX_BROADCAST_FILE_BYTES,
    )
    return joined.select(*df.columns, (col("_before") + col("_row")).alias(output_col))


def with_next_value(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` in ``key`` order as ``output_col``, wrapping at the end.

    ``key`` must be a unique integer column. A fixed-size sample of keys defines the range bounds.
    The first row of each range is replicated to the previous range, so one shuffle is enough.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_keys = (
        df.select(key).orderBy(xxhash64(key)).limit(RANGES_PER_PARTITION * n_partitions)
    )
    bounds = sorted(
        {
            bound
            for (bound,) in sampled_keys.union(df.select(F.min(key)).dropna()).collect()
        }
    )
    # A single string passes thousands of keys in one JVM call and is constant-folded to an array.
    range_starts = split(lit(",".join(map(str, bounds or [0]))), ",").cast(
        "array<bigint>"
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(range_starts, index + step) <= col(key), index + step
        ).otherwise(index)

    step_sizes = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    is_range_start = (get(range_starts, "_range") == col(key)).cast("int")
    replicated = (
        df.withColumn("_range", aggregate(lit(step_sizes), lit(0), binary_search_step))
        .withColumn("_guest", explode(sequence(lit(0), is_range_start)))
        .withColumn("_range", pmod(col("_range") - col("_guest"), size(range_starts)))
    )
    next_value = lead(value_col).over(
        Window.partitionBy("_range").orderBy("_guest", key)
    )
    return (
        replicated.withColumn(output_col, next_value)
        .filter("_guest = 0")
        .select(*df.columns, output_col)
    )
