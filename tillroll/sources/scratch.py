"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local_mode
from tillroll.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a job that was not given a target."""
    return f"{_get_scratch_root(spark)}/{label}-{files.generate_unique_name()}"


def create_temporary_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a temporary folder scoped to the enclosing ``releasing_intermediates`` block.

    Outside such a block, the folder is kept until the application exits.
    """
    return _register_cleanup(_create_intermediate_folder(spark))


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    A job's result may depend on these tables, so write or collect it inside the block. This limits
    the scratch space used by sequential jobs to what the largest one needs. Blocks can be nested.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in a folder from ``create_temporary_folder`` and read it back.

    Unlike caching, this survives executor loss, truncates the lineage of iterative jobs, allows
    column pruning on each read and gives the optimizer accurate size statistics.
    """
    return _materialize_to_folder(frame, create_temporary_folder(frame.sparkSession))


class Intermediates:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, files.TemporaryFolder] = {}

    def __enter__(self) -> "Intermediates":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as a table that is deleted when the block exits."""
        folder = _create_intermediate_folder(frame.sparkSession)
        table = _materialize_to_folder(frame, folder)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given intermediate tables. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table beyond this block, with the same lifetime as a ``materialize`` result."""
        _register_cleanup(self._folders.pop(table))
        return table


def _create_intermediate_folder(spark: SparkSession) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, f"{_get_scratch_root(spark)}/intermediate")


def _register_cleanup(folder: files.TemporaryFolder) -> files.TemporaryFolder:
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(folder.remove)
    return folder


def _materialize_to_folder(
    frame: DataFrame, folder: files.TemporaryFolder
) -> DataFrame:
    """Write ``frame`` to ``folder`` and read it back.

    Unless already configured, shuffle file cleanup is enabled for the write, since the upstream
    shuffle files are no longer needed afterwards.
    """
    spark = frame.sparkSession
    path = f"{folder.path}/rows"
    conf_was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if conf_was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        frame.write.parquet(path)
    finally:
        if conf_was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
    return spark.read.schema(frame.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(shared_dir or _get_local_temp_dir()).rstrip('/')}/tillroll"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillroll-")
