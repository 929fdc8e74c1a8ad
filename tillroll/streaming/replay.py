"""Replay stored data through a streaming job in batches, for backfills and testing."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import files
from tillroll.streaming.runtime import read_landing_stream

NUM_DELIVERIES = 3


class Feed(NamedTuple):
    """A landing folder, its input batches and a callable that starts the query consuming them."""

    folder: str
    deliveries: Sequence[DataFrame]
    start: Callable[[DataFrame], StreamingQuery]


def split_by_line_order(
    lines: DataFrame, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split export lines into contiguous ``line_no`` ranges."""
    min_line, max_line = lines.agg(F.min("line_no"), F.max("line_no")).first()
    if min_line is None:
        return [lines]
    bounds = [
        min_line + (max_line + 1 - min_line) * i // num_splits
        for i in range(num_splits + 1)
    ]
    line_no = col("line_no")
    return [
        lines.filter(line_no.between(low, high - 1))
        for low, high in zip(bounds, bounds[1:])
    ]


def split_by_key_hash(
    df: DataFrame, key: str, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows by a hash of ``key`` to simulate related rows arriving at different times."""
    return [
        df.filter(pmod(xxhash64(key), lit(num_splits)) == i) for i in range(num_splits)
    ]


def replay(*feeds: Feed) -> None:
    """Write batches to the feeds round-robin, running the feed's query to completion after each.

    Batches that were already written are skipped, so an interrupted replay can resume.
    """
    for index, batches in enumerate(
        zip(*(feed.deliveries for feed in feeds), strict=True)
    ):
        for feed, df in zip(feeds, batches):
            spark = df.sparkSession
            files.write_once(df, f"{feed.folder}/delivery-{index}")
            feed.start(
                read_landing_stream(spark, feed.folder, df.schema.toDDL())
            ).awaitTermination()
