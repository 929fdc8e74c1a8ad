"""Read tables from a data folder, which stores each table as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import TABLES
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse

# Physical table names in a data folder, which may also contain other teams' tables.
STORED_NAMES = {
    "users": "app_users",
    "brands": "brands",
    "receipts": "receipts",
    "items": "receipt_items",
}


def read_tables(
    spark: SparkSession, data_dir: str, *, as_found: bool = False
) -> Tables:
    """Read the four tables from ``data_dir``, which may be a data folder or a warehouse.

    The declared schemas are used by default, which avoids a pass over the Parquet footers. With
    ``as_found``, the schemas are inferred from the files instead.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.release():
        return warehouse.tables(as_found=as_found)

    def read_table(name: str) -> DataFrame:
        reader = spark.read if as_found else spark.read.schema(TABLES[name].ddl)
        return reader.parquet(get_table_path(data_dir, STORED_NAMES[name]))

    return Tables(read_table)


def list_table_folders(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """List the folders that contain a table's data files."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.release():
        return warehouse.folders(name)
    return [get_table_path(data_dir, STORED_NAMES[name])]


def get_table_path(data_dir: str, stored_name: str) -> str:
    return f"{data_dir}/{stored_name}.parquet"
