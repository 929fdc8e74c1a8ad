"""Helpers for applying vectorized functions to a DataFrame's Arrow batches in bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, run_start_mask

Built = TypeVar("Built")

SLICE_BYTES = 1 << 20


def map_arrow_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Sequence]], ddl: str
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``. It must yield the ``ddl`` columns as arrays or lists."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices with about ``slice_bytes`` of ``text``. Rows are never split."""
    return map_arrow_batches(
        texts, lambda batch: map(func, split_text_batch(batch, slice_bytes)), ddl
    )


def split_text_batch(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return split_batch(batch, np.diff(get_bytes_and_offsets(batch["text"])[1]), limit)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices whose total size, excluding their last row, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    _, offsets, data = (binary_array := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class WorkerCache(Generic[Built]):
    """Lazily evaluate ``factory(*arguments)`` once per Python worker and cache it across tasks.

    The arguments are broadcast, so they must be plain data of bounded size, such as a vocabulary.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]

    def release(self) -> None:
        self._shared.destroy()
