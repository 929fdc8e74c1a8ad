"""Register the four tables in a Spark catalog database, for tools that query by table name."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import TableSpec
from tillroll.session import write_and_count
from tillroll.sources import files
from tillroll.sources.scratch import make_scratch_path
from tillroll.sources.tables import Tables

log = logging.getLogger(__name__)

BUCKET_COLUMN = "receipt_id"


class CatalogDatabase:
    """A catalog database of external Parquet tables. Dropping a table leaves its files in place."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(spark, location)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": name, "location": f"{self.location}/_database"},
        )

    def recreate(self, spec: TableSpec, num_buckets: int | None = None) -> None:
        """Drop the table if it exists and create an empty one with the declared schema.

        If ``num_buckets`` is set, receipts and items are bucketed by receipt id, so reports can
        join them and count distinct receipts without shuffling either table.
        """
        folder = f"{self.location}/{spec.name}/{files.generate_unique_name()}"
        files.create_folder(self.spark, folder)
        is_bucketed = num_buckets and BUCKET_COLUMN in spec.column_names
        bucket_clause = (
            f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {num_buckets:d} BUCKETS"
            if is_bucketed
            else ""
        )
        sql_params = {"table": self._qualified(spec.name)}
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_params)
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({spec.ddl}) USING parquet {bucket_clause} LOCATION :folder",
            {**sql_params, "folder": folder},
        )

    def attach(self, spec: TableSpec, folders: list[str]) -> None:
        """Register existing Parquet files in the catalog without copying them.

        A table has a single location, so multiple folders are registered as a UNION ALL view.
        """
        sql_params = {"table": self._qualified(spec.name)}
        uris = [files.qualify_path(self.spark, folder) for folder in folders]
        if not uris:
            self.recreate(spec)
        elif len(uris) == 1:
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:table) ({spec.ddl}) USING parquet LOCATION :folder",
                {**sql_params, "folder": uris[0]},
            )
        else:
            columns = ", ".join(spec.column_names)
            queries = [
                f"SELECT {columns} FROM parquet.`{uri.replace('`', '``')}`"
                for uri in uris
            ]
            self.spark.sql(
                f"CREATE VIEW {sql_params['table']} AS {' UNION ALL '.join(queries)}"
            )

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` by column name and return its row count. Skip the write if it is empty."""
        if df.isEmpty():
            log.warning("There are no rows to add to table %s", name)
            return 0
        table = self._qualified(name)
        aligned_df = df.select(self.read(name).columns)
        row_count = write_and_count(
            aligned_df, lambda observed_df: observed_df.write.insertInto(table)
        )
        log.info("Appended %d rows to table %s", row_count, table)
        return row_count

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def tables(self) -> Tables:
        return Tables(self.read)

    def columns(self, name: str) -> dict[str, str]:
        """Return column types by name in schema order, or an empty dict if the table is missing."""
        table = self._qualified(name)
        if not self.spark.catalog.tableExists(table):
            return {}
        return dict(self.spark.table(table).dtypes)

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{name}"


def get_or_create_bucketed_copy(
    df: DataFrame, folder: str, num_buckets: int
) -> DataFrame:
    """Return a copy of ``df`` bucketed and sorted by receipt id, to avoid shuffling it in joins.

    The copy is written once under ``folder`` and reused by later calls. Spark stores bucketing
    metadata only in its catalog, so the files are temporarily registered as a table.
    """
    spark = df.sparkSession
    bucket_clause = f"CLUSTERED BY ({BUCKET_COLUMN}) SORTED BY ({BUCKET_COLUMN}) INTO {num_buckets:d} BUCKETS"

    @contextmanager
    def temporary_table(path: str) -> Iterator[str]:
        name = f"tillroll_{files.generate_unique_name()}"
        files.create_folder(spark, path)
        spark.sql(
            f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet {bucket_clause} LOCATION :path",
            {"path": files.qualify_path(spark, path)},
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")

    def write_buckets(staging_path: str) -> None:
        with temporary_table(staging_path) as name:
            df.repartition(num_buckets, BUCKET_COLUMN).write.insertInto(name)

    path = f"{folder}/{num_buckets}-buckets"
    files.create_if_absent(spark, path, write_buckets)
    with temporary_table(path) as name:
        return spark.table(name)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[CatalogDatabase]:
    """Yield a temporary database in scratch space and drop it from the catalog on exit.

    The data files are retained, so DataFrames created within the block remain readable.
    """
    name = f"tillroll_{files.generate_unique_name()}"
    database = CatalogDatabase(spark, name, make_scratch_path(spark, "catalog"))
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
