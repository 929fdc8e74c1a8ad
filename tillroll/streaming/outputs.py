"""Exactly-once Parquet sinks for streaming jobs, partitioned by micro-batch.

Each batch is written to a staging folder and then renamed to ``batch_id=N``, so readers never see
a partial batch. If Spark retries a batch after a restart and its folder already exists, the write
is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tillroll.operators.ranking import keep_last
from tillroll.session import create_small_dataframe
from tillroll.sources import files

BATCH_PREFIX = "batch_id="


class BatchPartitionedTable:
    """Storage layout shared by all three sink types. ``split_by`` subpartitions each batch."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, split_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.split_by = split_by
        self.columns = StructType.fromDDL(ddl).names
        files.create_folder(spark, path)

    def write(self, batch_id: int, df: DataFrame) -> None:
        files.write_once(df.select(self.columns), self._folder(batch_id), self.split_by)

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        names = files.list_names(self.spark, self.path)
        ids = [
            name.removeprefix(BATCH_PREFIX)
            for name in names
            if name.startswith(BATCH_PREFIX)
        ]
        return max(map(int, ids), default=-1)

    def read_batches(self, start_id: int, end_id: int) -> DataFrame:
        """Read batches ``start_id`` to ``end_id`` inclusive, with a ``batch_id`` column."""
        ddl = f"{self.ddl}, batch_id bigint"
        if end_id < 0:
            return create_small_dataframe(self.spark, [], ddl)
        folders = [self._folder(batch_id) for batch_id in range(start_id, end_id + 1)]
        return (
            self.spark.read.schema(ddl).option("basePath", self.path).parquet(*folders)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch_id}"


class AppendTable(BatchPartitionedTable):
    """An append-only sink."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(self.path).select(self.columns)


class SnapshotTable(BatchPartitionedTable):
    """A sink that stores a full snapshot per batch, for small results like daily or brand sums."""

    def read(self, as_of: int | None = None) -> DataFrame:
        batch_id = self.last_batch() if as_of is None else as_of
        return self.read_batches(batch_id, batch_id).select(self.columns)

    def add(self, batch_id: int, increments: DataFrame, keys: Sequence[str]) -> None:
        """Add ``increments`` to the previous batch's totals by key and write a new snapshot."""
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in keys
        ]
        combined = self.read(batch_id - 1).unionByName(increments)
        self.write(batch_id, combined.groupBy(*keys).agg(*sum_exprs))


class UpsertTable:
    """A merge-on-read sink that writes only changed keys, so write cost is independent of its size.

    Every ``full_every`` batches it is compacted into a full snapshot, which bounds the number of
    batches a reader merges. The interval is part of the layout and must never change for a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        full_every: int = 64,
    ):
        self._batches = BatchPartitionedTable(spark, path, f"{ddl}, is_live boolean")
        self._keys = keys
        self._full_every = full_every

    def read(self, as_of: int | None = None) -> DataFrame:
        end_id = self._batches.last_batch() if as_of is None else as_of
        return self._current(
            self._batches.read_batches(end_id - end_id % self._full_every, end_id)
        )

    def apply(
        self, batch_id: int, upserts: DataFrame, removals: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removals``, then insert or update the rows in ``upserts``."""
        changes = upserts.withColumn("is_live", lit(True))
        if removals is not None:
            changes = changes.unionByName(removals.withColumn("is_live", lit(False)))
        if batch_id > 0 and batch_id % self._full_every == 0:
            prior_batches = self._batches.read_batches(
                batch_id - self._full_every, batch_id - 1
            )
            changelog = prior_batches.unionByName(
                changes.withColumn("batch_id", lit(batch_id))
            )
            changes = self._current(changelog).withColumn("is_live", lit(True))
        self._batches.write(batch_id, changes)

    def _current(self, changelog: DataFrame) -> DataFrame:
        latest = keep_last(changelog, self._keys, struct("batch_id", "is_live"))
        return latest.filter("is_live").drop("batch_id", "is_live")
