"""A Parquet warehouse with atomic multi-table commits."""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import SCAN_MONTH, PARTITIONED_TABLES, TABLES, UNPLACED_PARTITION
from tillroll.session import write_and_count, run_in_parallel, create_small_dataframe
from tillroll.sources import files
from tillroll.sources.tables import Tables

log = logging.getLogger(__name__)

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class PartitionedWrite(NamedTuple):
    """Rows to write to a table partitioned by the ``split_by`` column.

    If ``only`` is None, the whole table is overwritten. Otherwise, the partitions present in
    ``rows`` or listed in ``only`` are overwritten, and all other partitions keep their files.
    """

    rows: DataFrame
    split_by: str | None
    only: Collection[str | None] | None = None


@dataclass(frozen=True)
class _StoredTable:
    ddl: str
    split_by: str | None
    folders: list[str]
    changed_in: int = 0

    def folders_of(self, values: Collection[str | None]) -> list[str]:
        suffixes = tuple(
            f"/{self.split_by}={value or NULL_PARTITION}" for value in values
        )
        return [folder for folder in self.folders if folder.endswith(suffixes)]


class Warehouse:
    """Versioned tables under one root path, supporting a single writer and concurrent readers.

    Data is always written to new folders. Each release is then committed by writing a small
    numbered manifest that lists the current folders of every table. As a result, a failed job
    leaves all tables unchanged, a job can read the table it overwrites, and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __contains__(self, name: str) -> bool:
        return name in self._stored_tables(self.release())

    def release(self) -> int:
        """Return the latest release number, or 0 if nothing has been committed."""
        names = files.list_names(self.spark, f"{self.root}/_releases")
        releases = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(releases, default=0)

    def changed_in(self, name: str) -> int:
        """Return the release that last modified the table."""
        return self._stored_table(name).changed_in

    def is_split(self, name: str) -> bool:
        return self._stored_table(name).split_by is not None

    def folders(self, name: str, release: int | None = None) -> list[str]:
        """Return the table's data folders, for tools that read Parquet directly."""
        return self._paths(self._stored_table(name, release).folders)

    def stale_folders(self, keep_releases: int = 1) -> list[str]:
        """Return folders referenced only by expired releases or orphaned by failed jobs."""
        latest_release = self.release()
        referenced = [
            {
                folder
                for table in self._stored_tables(release).values()
                for folder in table.folders
            }
            for release in range(latest_release, 0, -1)
        ]
        expired = (
            set()
            .union(*referenced[keep_releases:])
            .difference(*referenced[:keep_releases])
        )
        committed = {
            "/".join(folder.split("/")[:2]) for folder in set().union(*referenced)
        }
        orphaned = {
            f"{name}/{attempt}"
            for name in self._stored_tables(latest_release)
            for attempt in files.list_names(self.spark, f"{self.root}/{name}")
            # A folder for the next release may belong to a job that is still running.
            if attempt < f"attempt={latest_release + 1:08d}"
        } - committed
        return self._paths(
            sorted(folder for folder in expired | orphaned if ":" not in folder)
        )

    def read(self, name: str, release: int | None = None) -> DataFrame:
        """Read a table as of ``release``, defaulting to the latest."""
        return _select_declared_columns(name, self.read_parts(name, release=release))

    def read_parts(
        self,
        name: str,
        values: Collection[str | None] | None = None,
        release: int | None = None,
    ) -> DataFrame:
        """Read the partitions matching ``values``, including the partition column.

        The whole table is read if it is unpartitioned or ``values`` is None.
        """
        table = self._stored_table(name, release)
        should_prune = table.split_by and values is not None
        folders = table.folders_of(values) if should_prune else table.folders
        if not folders:
            return create_small_dataframe(self.spark, [], table.ddl)
        options = {"basePath": f"{self.root}/{name}"} if table.split_by else {}
        df = (
            self.spark.read.schema(table.ddl)
            .options(**options)
            .parquet(*self._paths(folders))
        )
        return df.select(StructType.fromDDL(table.ddl).names) if table.split_by else df

    def tables(self, *, as_found: bool = False) -> Tables:
        """Return a snapshot of the tables at the current release, unaffected by later writes.

        With ``as_found``, schemas are inferred from the files instead of read from the manifest.
        """
        release = self.release()

        def open_table(name: str) -> DataFrame:
            folders = as_found and self.folders(name, release)
            return (
                self.spark.read.parquet(*folders)
                if folders
                else self.read(name, release)
            )

        def open_months(name: str, months: Collection[str]) -> DataFrame:
            partitions = (
                [*months, UNPLACED_PARTITION] if name in PARTITIONED_TABLES else None
            )
            return _select_declared_columns(
                name, self.read_parts(name, partitions, release)
            )

        return Tables(open_table, None if as_found else open_months)

    def replace(
        self, changes: Mapping[str, DataFrame | PartitionedWrite]
    ) -> dict[str, int]:
        """Atomically create or overwrite tables or partitions and return rows written per table."""
        current = self._stored_tables(self.release())
        retained = {}
        dfs = {}
        for name, change in changes.items():
            df, partition_col, partitions = (
                change
                if isinstance(change, PartitionedWrite)
                else PartitionedWrite(change, None)
            )
            folders = set()
            if partitions is not None and name in current:
                if current[name].split_by != partition_col:
                    raise ValueError(f"Table {name} is not split by {partition_col}")
                folders = set(current[name].folders).difference(
                    current[name].folders_of(partitions)
                )
            ddl = df.schema.toNullable().toDDL()
            retained[name], dfs[name] = (
                _StoredTable(ddl, partition_col, sorted(folders)),
                df,
            )
        return self._write(retained, dfs, displace=True)

    def append(self, dfs: Mapping[str, DataFrame]) -> dict[str, int]:
        """Atomically append to the given tables and return the number of rows added to each.

        Columns are matched by name. Empty DataFrames are skipped.
        """
        tables = {name: self._stored_table(name) for name in dfs}
        aligned_dfs = {
            name: df.select((schema := StructType.fromDDL(tables[name].ddl)).names).to(
                schema
            )
            for name, df in dfs.items()
            if not df.isEmpty()
        }
        row_counts = dict.fromkeys(dfs, 0)
        if aligned_dfs:
            row_counts.update(self._write(tables, aligned_dfs, displace=False))
        return row_counts

    def adopt(self, folders: Mapping[str, list[str]]) -> None:
        """Register existing Parquet folders as core tables without copying the data.

        The folders are never modified, so each table is a shallow clone that stays valid as long
        as they remain in place.
        """
        external_tables = {
            name: _StoredTable(
                TABLES[name].ddl,
                None,
                [files.qualify_path(self.spark, path) for path in paths],
            )
            for name, paths in folders.items()
        }
        self._add_release(self.release(), external_tables)

    def _write(
        self,
        tables: Mapping[str, _StoredTable],
        dfs: Mapping[str, DataFrame],
        displace: bool,
    ) -> dict[str, int]:
        """Write ``dfs`` and commit a release. With ``displace``, overwrite matching partitions."""
        base_release, updated_tables = self.release(), {}
        # Use partition-style naming so one scan can read partitions from multiple attempts.
        attempt = f"attempt={base_release + 1:08d}-{files.generate_unique_name()}"

        def write_table(name: str) -> int:
            table = tables[name]
            df = dfs[name]
            folder = f"{name}/{attempt}"
            path = f"{self.root}/{folder}"
            partition_col = table.split_by
            if partition_col:
                # Rebalance so small partitions get one file and large ones are split as needed.
                df = df.hint("rebalance", partition_col)
            row_count = write_and_count(
                df,
                lambda output_df: output_df.write.parquet(
                    path, partitionBy=partition_col
                ),
            )
            partitions = [
                f"/{entry}"
                for entry in files.list_names(self.spark, path)
                if "=" in entry
            ]
            added = (
                [folder + partition for partition in partitions]
                if partition_col
                else [folder]
            )
            retained = [
                f
                for f in table.folders
                if not (displace and f.endswith(tuple(partitions)))
            ]
            updated_tables[name] = replace(table, folders=[*retained, *added])
            log.info("Wrote %d rows to table %s", row_count, name)
            return row_count

        row_counts = run_in_parallel(self.spark, write_table, dfs)
        self._add_release(base_release, updated_tables)
        return row_counts

    def _add_release(
        self, base_release: int, updated_tables: Mapping[str, _StoredTable]
    ) -> None:
        tables = self._stored_tables(base_release)
        for name, table in updated_tables.items():
            tables[name] = replace(table, changed_in=base_release + 1)
        manifest_json = json.dumps(
            {name: asdict(table) for name, table in tables.items()}
        )
        files.create_text(
            self.spark, self._release_path(base_release + 1), manifest_json
        )

    def _paths(self, folders: list[str]) -> list[str]:
        """Resolve manifest folders to full paths.

        Managed folders are relative so the warehouse can be moved. External folders are URIs.
        """
        return [path if ":" in path else f"{self.root}/{path}" for path in folders]

    def _release_path(self, release: int) -> str:
        return f"{self.root}/_releases/{release:08d}.json"

    def _stored_tables(self, release: int) -> dict[str, _StoredTable]:
        if release == 0:
            return {}
        manifest = json.loads(files.read_text(self.spark, self._release_path(release)))
        return {name: _StoredTable(**entry) for name, entry in manifest.items()}

    def _stored_table(self, name: str, release: int | None = None) -> _StoredTable:
        tables = self._stored_tables(self.release() if release is None else release)
        if name not in tables:
            raise MissingTableError(
                f"The warehouse at {self.root} has no table {name!r}"
            )
        return tables[name]


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    """Drop a core table's partition column, which is not part of its declared schema."""
    return df.drop(SCAN_MONTH) if name in PARTITIONED_TABLES else df
