"""Versioned output folders for jobs that write to the same target repeatedly.

The latest completed run is the job's output. Older and incomplete runs are left in place, and
cleanup is up to the owner of the target.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.sources import files

COMPLETION_MARKER = "_COMPLETE"


@contextmanager
def new_run(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield an empty run folder under ``target`` and mark it complete if the block succeeds."""
    folder = _folder(target, max(_list_run_numbers(spark, target), default=0) + 1)
    files.create_folder(spark, folder)
    yield folder
    files.create_text(spark, f"{folder}/{COMPLETION_MARKER}", "")


def has_completed_run(spark: SparkSession, target: str) -> bool:
    return any(_iter_completed_runs(spark, target))


def get_latest_run(spark: SparkSession, target: str) -> str:
    for folder in _iter_completed_runs(spark, target):
        return folder
    raise FileNotFoundError(f"No run into {target} has completed")


def _iter_completed_runs(spark: SparkSession, target: str) -> Iterator[str]:
    folders = (
        _folder(target, n)
        for n in sorted(_list_run_numbers(spark, target), reverse=True)
    )
    return (
        folder
        for folder in folders
        if files.exists(spark, f"{folder}/{COMPLETION_MARKER}")
    )


def _list_run_numbers(spark: SparkSession, target: str) -> list[int]:
    matches = (
        re.fullmatch(r"run-(\d+)", name) for name in files.list_names(spark, target)
    )
    return [int(match[1]) for match in matches if match]


def _folder(target: str, run_number: int) -> str:
    return f"{target.rstrip('/')}/run-{run_number:06d}"
