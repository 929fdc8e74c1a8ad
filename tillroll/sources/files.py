"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI that includes the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    staging_path = _make_staging_path(path)
    file_system, hadoop_path = _resolve_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    _publish(spark, staging_path, path)


def write_once(rows: DataFrame, path: str, split_by: str | None = None) -> None:
    """Atomically write a Parquet folder unless it already exists."""
    create_if_absent(
        rows.sparkSession, path, partial(rows.write.parquet, partitionBy=split_by)
    )


def create_if_absent(
    spark: SparkSession, path: str, make: Callable[[str], None]
) -> None:
    """Unless ``path`` exists, call ``make`` to write a staging path, then rename it to ``path``."""
    if not exists(spark, path):
        staging_path = _make_staging_path(path)
        make(staging_path)
        _publish(spark, staging_path, path)


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{generate_unique_name()}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _make_staging_path(path: str) -> str:
    """Return a unique sibling path, prefixed with an underscore so Spark's readers skip it."""
    return f"{path.rpartition('/')[0]}/_draft-{generate_unique_name()}"


def _publish(spark: SparkSession, draft: str, path: str) -> None:
    file_system, source = _resolve_path(spark, draft)
    _, target = _resolve_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"Another writer has already published {path}")
    if not file_system.rename(source, target):
        raise OSError(f"Could not rename {draft} to {path}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
