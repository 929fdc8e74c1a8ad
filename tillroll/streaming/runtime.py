"""Shared helpers for reading landing folders and starting streaming queries."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import default_settings, is_local_mode
from tillroll.sources import files

log = logging.getLogger(__name__)

MAX_LINES_PER_EXPORT = 10**12

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def land_export(lines: DataFrame, folder: str, export_no: int) -> None:
    """Write export number ``export_no`` to a landing folder, unless it already exists.

    Line numbers are offset so they sort after those of all earlier exports.
    """
    renumbered = lines.withColumn(
        "line_no", col("line_no") + export_no * MAX_LINES_PER_EXPORT
    )
    files.write_once(renumbered, f"{folder}/export-{export_no}")


def read_landing_stream(
    spark: SparkSession, folder: str, ddl: str, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``folder`` as a stream, oldest first."""
    files.create_folder(spark, folder)
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_stream(
    df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch, resuming from its checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise, it processes all available files and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when a batch is fully evaluated. Persist and count so this happens
        # exactly once, whether the batch is written to several tables or skipped on a retry.
        batch_df.persist()
        try:
            row_count = batch_df.count()
            apply_batch(batch_df, batch_id)
            log.info(
                "Applied batch %d, of %d rows, for %s",
                batch_id,
                row_count,
                checkpoint_dir,
            )
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with default_settings(df.sparkSession, _stream_settings(df.sparkSession)):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once in update mode, with ``aggregates`` over the first batch containing it.

    Unlike ``dropDuplicates``, this can choose which row of that batch to keep, and it partially
    aggregates hot keys before the shuffle. In a stream, ``current_timestamp`` is the batch
    timestamp and is stable across retries, so a key is new if its min and max timestamps match.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming config, with one shuffle partition per core in local mode.

    Each shuffle partition has its own state store, so the default 200 would overload one machine.
    """
    if not is_local_mode(spark):
        return STATE_STORE_SETTINGS
    num_cores = spark.sparkContext.defaultParallelism
    return {**STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": str(num_cores)}
