"""Co-occurrence counts as a sparse matrix product, summed over shards of the groups."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, greatest, least

from tillroll.operators.sizing import num_partitions_for

Part = TypeVar("Part")

ROWS_PER_SHARD = 2_000_000
# Python worker buffer sizes: input rows per matrix product, and cells per batch returned to Spark.
ROWS_PER_PRODUCT = 250_000
CELLS_PER_BATCH = 20_000


def cooccurrence_counts(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Count the groups containing each pair, as ``(member_a, member_b, groups)`` with a < b.

    ``memberships`` must be deduplicated, with no nulls and string members. For the binary
    group-by-member matrix A, the counts are the upper triangle of A^T A. Each chunk of complete
    groups computes a partial product and emits only its nonzero cells. This avoids exploding
    each group into pair rows, and a member that appears in most groups is not a hot key.
    Input and output are streamed, so a worker never holds a full shard or its product in memory.
    """
    return (
        memberships.repartition(
            num_partitions_for(memberships, rows_per_shard), group_col
        )
        .groupBy(group_col)
        .agg(collect_list(member_col).alias("_members"))
        .select("_members")
        .mapInArrow(_count_pairs, "left string, right string, groups bigint")
        .groupBy(
            least("left", "right").alias("member_a"),
            greatest("left", "right").alias("member_b"),
        )
        .agg(F.sum("groups").alias("groups"))
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial pair counts from batches containing one member list per group."""
    arrays = (batch.column(0) for batch in batches)
    for chunk in _batch_by_size(
        arrays, lambda array: len(array.flatten()), ROWS_PER_PRODUCT
    ):
        member_lists = pa.concat_arrays(chunk)
        encoded = member_lists.flatten().dictionary_encode()
        names = encoded.dictionary
        rows = _product_rows(
            encoded.indices.to_numpy(), member_lists.value_lengths().to_numpy()
        )
        for cells in _batch_by_size(rows, lambda row: len(row[0]), CELLS_PER_BATCH):
            left, right, counts = (np.concatenate(column) for column in zip(*cells))
            yield pa.record_batch(
                {"left": names.take(left), "right": names.take(right), "groups": counts}
            )
    pa.default_memory_pool().release_unused()


def _product_rows(members: np.ndarray, group_sizes: np.ndarray) -> Iterator[tuple]:
    """Yield ``(left, right, counts)`` for each upper-triangle row, given flattened groups."""
    # Rows of A: each group's members, stored contiguously in ascending order.
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    members = members[np.lexsort((members, group_ids))]
    group_end = np.cumsum(group_sizes)[group_ids]
    # Columns of A: the positions at which each member occurs.
    positions_by_member = np.split(
        np.argsort(members), np.cumsum(np.bincount(members))[:-1]
    )

    for member_id, positions in enumerate(positions_by_member):
        # Build one row of A^T A by counting the members after this one in each of its groups.
        lengths = group_end[positions] - positions - 1
        offsets = np.repeat(positions + 1 - (np.cumsum(lengths) - lengths), lengths)
        following = members[offsets + np.arange(len(offsets))]
        right_ids, counts = np.unique(following, return_counts=True)
        yield np.full(len(right_ids), member_id), right_ids, counts


def _batch_by_size(
    items: Iterable[Part], size_fn: Callable[[Part], int], limit: int
) -> Iterator[list[Part]]:
    """Yield all items in batches, flushing each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
