"""Size-based broadcast and partitioning helpers. Most use optimizer statistics and run no job."""

import math

from pyspark.sql import DataFrame

from tillroll.sources.scratch import materialize

# Inputs below the minimum are not worth parallelizing. Above the maximum, row groups are plentiful.
REPARTITION_MIN_BYTES = 1 << 20
REPARTITION_MAX_BYTES_PER_CORE = 256 << 20


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether ``frame`` is within ``limit`` or else ``spark.sql.autoBroadcastJoinThreshold``."""
    return _plan_size_bytes(_optimized_plan(df)) <= (
        max_bytes or _broadcast_threshold(df)
    )


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Check if the total input size of ``df`` is within the broadcast threshold."""
    return _input_size_bytes(df) <= _broadcast_threshold(df)


def with_size_stats(agg_df: DataFrame) -> DataFrame:
    """Give an aggregate accurate size statistics before it is joined back to its source.

    The optimizer estimates an aggregate to be as large as its input, and would shuffle that input
    for the join. Once materialized, a small aggregate is sized correctly and broadcast instead.
    """
    return agg_df if inputs_fit_broadcast(agg_df) else materialize(agg_df)


def repartition_for_cores(df: DataFrame, column: str) -> DataFrame:
    """Repartition before expensive per-row work if too few input files would leave most cores idle.

    Tiny inputs, large inputs and inputs already split across many files are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    in_size_range = (
        REPARTITION_MIN_BYTES
        <= _input_size_bytes(df)
        <= cores * REPARTITION_MAX_BYTES_PER_CORE
    )
    if in_size_range and 2 * len(df.inputFiles()) < cores:
        return df.repartition(cores, column)
    return df


def num_partitions_for(df: DataFrame, rows_per_partition: int) -> int:
    """Count the rows and return the number of partitions needed, at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / rows_per_partition))


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _input_size_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
