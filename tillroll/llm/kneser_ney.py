"""Byte n-gram models with modified Kneser-Ney smoothing, one per language.

The estimator follows Chen and Goodman (1998). A byte-level model needs no tokenization, has no
out-of-vocabulary words, and holds at most 256 ** order n-grams per order regardless of corpus size.
Each n-gram is packed into an integer, with its last byte in the least significant position.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.arrays import mix64, concat_ranges, run_start_mask, segment_sums
from tillroll.llm.batches import (
    WorkerCache,
    get_bytes_and_offsets,
    map_arrow_batches,
    split_text_batch,
)
from tillroll.llm.corpus import select_texts, deduplicate_by_doc_id
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

# Marks the start and end of each text. This byte never occurs in valid UTF-8.
BOUNDARY = 0xFF
MAX_ORDER = 7

# Target and maximum number of entries per shard. An entry takes 12 bytes.
SHARD_ENTRIES = 1 << 22
MAX_SHARD_ENTRIES = 1 << 25

_SLICE_BYTES = 2 << 20


class LanguageModels(NamedTuple):
    """Fitted models. ``shards`` has ``(shard, n_entries, keys, values)``: sorted hashes and weights.

    N-grams are sharded by language and second-to-last byte, which co-locates them with their
    suffixes. Unigrams are replicated to every shard, so each prediction needs only one shard.
    """

    order: int
    n_shards: int
    shards: DataFrame


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    shard_entries: int = SHARD_ENTRIES,
    weight: Column | float = 1,
) -> LanguageModels:
    """Fit one model per ``lang`` on the n-grams of every row. Null is treated as its own language.

    Counts are weighted by ``weight``. Totals are rounded, with a minimum of 1 per observed n-gram.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}")
    with Intermediates() as scratch:
        texts = _texts_with_language(docs, lit(weight).cast("double").alias("weight"))
        top_order_counts = scratch.table(_count_ngrams(texts, order))
        entries = scratch.table(
            _smoothed_weights(
                scratch.table(_with_lower_order_ngrams(top_order_counts, order))
            )
        )
        n_shards = max(1, -(-entries.count() // shard_entries))
        shard_id = pmod(pmod("language", lit(n_shards)) + col("route"), lit(n_shards))
        target_shards = when(col("length") > 1, array(shard_id)).otherwise(
            sequence(lit(0), lit(n_shards - 1))
        )
        shards = (
            entries.withColumn("shard", explode(target_shards))
            .groupBy("shard")
            .applyInArrow(
                _serialize_shard,
                "shard long, n_entries long, keys binary, values binary",
            )
        )
        return LanguageModels(order, n_shards, materialize(shards))


def log_losses(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``(doc_id, log_loss)``, each text's negative log-likelihood under its language's model.

    Shards are broadcast one at a time, each for one pass over the texts, which are never shuffled.
    Languages without a model use a uniform distribution over bytes. Rows are deduplicated with
    ``deduplicate_by_doc_id``.
    """
    if not models.shards.where(col("n_entries") > MAX_SHARD_ENTRIES).isEmpty():
        raise ValueError(
            "A shard is too large to broadcast; fit with a lower order or more shards"
        )
    texts = _texts_with_language(deduplicate_by_doc_id(docs))
    with Intermediates() as scratch:
        shard_losses = [
            _score_shard(texts, models, shard_id, scratch)
            for shard_id in range(models.n_shards)
        ]
        losses = reduce(DataFrame.union, shard_losses).groupBy("doc_id")
        return materialize(losses.agg(F.sum("loss").alias("log_loss")))


def _texts_with_language(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return select_texts(
        docs, xxhash64(col("lang").cast("string")).alias("language"), *extra_columns
    )


def _group_batch_by(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[int | float, pa.RecordBatch]]:
    values = batch[column].to_numpy()
    sort_order = np.argsort(values, kind="stable")
    for indices in np.split(
        sort_order, np.flatnonzero(run_start_mask(values[sort_order]))
    )[1:]:
        yield values[indices[0]].item(), (
            batch if len(indices) == len(batch) else batch.take(indices)
        )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, with per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.insert(data, np.repeat(offsets, order - 1), BOUNDARY)
    size = len(padded) - order + 1
    ngrams = padded[:size].astype(np.uint32 if order <= 4 else np.uint64)
    for step in range(1, order):
        ngrams <<= 8
        ngrams |= padded[step : step + size]
    text_indices = np.arange(len(offsets))
    padding_starts = offsets[1:] + (order - 1) * text_indices[:-1] + 1
    padding = concat_ranges(padding_starts, np.full(len(padding_starts), order - 2))
    return np.delete(ngrams, padding), offsets + text_indices


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for language, language_rows in _group_batch_by(batch, "language"):
            for weight, rows in _group_batch_by(language_rows, "weight"):
                ngrams = (
                    _extract_ngrams(chunk["text"], order)[0]
                    for chunk in split_text_batch(rows, _SLICE_BYTES)
                )
                chunk_ngrams, chunk_counts = zip(
                    *(np.unique(chunk, return_counts=True) for chunk in ngrams)
                )
                codes, unique_ngrams = pd.factorize(np.concatenate(chunk_ngrams))
                totals = weight * np.bincount(codes, np.concatenate(chunk_counts))
                yield [
                    np.full(len(unique_ngrams), language),
                    unique_ngrams.astype(np.int64),
                    totals,
                ]

    partial_counts = map_arrow_batches(
        texts.drop("doc_id"), count_batch, "language long, gram long, n double"
    )
    # Round to 6 decimals first so that floating-point summation order cannot change how .5 rounds.
    total = greatest(F.round(F.round(F.sum("n"), 6)).cast("long"), lit(1))
    return partial_counts.groupBy("language", "gram").agg(total.alias("n"))


def _with_lower_order_ngrams(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Return ``(language, length, gram, n)``. Lower orders count their distinct preceding bytes."""

    def extract_suffix(length: int) -> Column:
        return struct(
            lit(length).alias("length"),
            (col("gram") % (1 << 8 * length)).alias("gram"),
            (shiftright("gram", 8 * length) % 256).alias("before"),
        )

    suffixes = top_order_counts.select(
        "language", inline(array(*map(extract_suffix, range(1, order))))
    )
    continuation_counts = suffixes.groupBy("language", "length", "gram").agg(
        count_distinct("before").alias("n")
    )
    return continuation_counts.unionByName(
        top_order_counts.withColumn("length", lit(order))
    )


def _smoothed_weights(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability and each context's backoff weight."""
    count_of_counts = [count_if(col("n") == n) for n in range(5)]
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        n: n - (n + 1) * scale * try_divide(count_of_counts[n + 1], count_of_counts[n])
        for n in (1, 2, 3)
    }
    # Fall back to half the count when there are too few rare n-grams to estimate a discount.
    valid_discounts = [
        when((d > 0) & (d < n), d).otherwise(n / 2) for n, d in estimates.items()
    ]
    discounts = counts.groupBy("language", "length").agg(
        array(*valid_discounts).alias("discounts")
    )

    # A context has at most 256 n-grams, so window partitions stay small.
    context = shiftright("gram", 8)
    context_window = Window.partitionBy("language", "length", context)
    discount = get("discounts", least("n", lit(3)).cast("int") - 1)
    weights = join_dimension(
        counts, discounts, ["language", "length"], spread_by="gram"
    ).withColumns(
        {
            "own": (col("n") - discount) / F.sum("n").over(context_window),
            "left_over": F.sum(discount).over(context_window)
            / F.sum("n").over(context_window),
            "is_eldest": col("gram") == F.min("gram").over(context_window),
        }
    )
    is_context = col("is_context") == 1
    return weights.withColumn(
        "is_context", explode(sequence(lit(0), col("is_eldest").cast("int")))
    ).select(
        "language",
        "length",
        "is_context",
        (context % 256).alias("route"),
        when(is_context, context).otherwise(col("gram")).alias("gram"),
        when(is_context, col("left_over")).otherwise(col("own")).alias("weight"),
    )


def _keys(language, length, is_context, ngrams: np.ndarray) -> np.ndarray:
    tagged = ngrams.astype(np.int64) * 16 + length * 2 + is_context
    return mix64(
        (mix64(tagged.view(np.uint64)).view(np.int64) + language).view(np.uint64)
    )


def _serialize_shard(entries: pa.Table) -> pa.Table:
    keys = _keys(
        *(entries[c].to_numpy() for c in ("language", "length", "is_context", "gram"))
    )
    sort_order = np.argsort(keys)
    values = entries["weight"].to_numpy()[sort_order].astype("<f4")
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "n_entries": [len(keys)],
            "keys": [keys[sort_order].astype("<u8").tobytes()],
            "values": [values.tobytes()],
        }
    )


class _Shard:
    def __init__(self, keys: bytes = b"", values: bytes = b""):
        # Append a maximum-value sentinel key so that binary search always returns a valid index.
        self.keys = np.append(np.frombuffer(keys, "<u8"), ~np.uint64(0))
        self.values = np.append(np.frombuffer(values, "<f4"), np.float32(0))

    def probabilities(
        self, language: int, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Interpolate probabilities from the uniform distribution up to the full n-gram order."""
        if order == 0:
            return np.full(len(ngrams), 1 / 256)
        codes, suffixes = pd.factorize(ngrams % (1 << 8 * (order - 1)))
        lower_order_probs = self.probabilities(language, suffixes, order - 1)[codes]
        discounted_probs = self._find(_keys(language, order, 0, ngrams), missing=0)
        return (
            discounted_probs
            + self._find(_keys(language, order, 1, ngrams >> 8), missing=1)
            * lower_order_probs
        )

    def _find(self, keys: np.ndarray, missing: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], missing)


def _score_shard(
    texts: DataFrame, models: LanguageModels, shard_id: int, scratch: Intermediates
):
    """Return ``(doc_id, loss)``, one shard's contribution to each text's log loss."""
    order, n_shards = models.order, models.n_shards
    shard_row = (
        models.shards.where(col("shard") == shard_id).select("keys", "values").first()
    )
    shard_cache = WorkerCache(texts.sparkSession, _Shard, *(shard_row or ()))

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for language, rows in _group_batch_by(batch, "language"):
            for chunk in split_text_batch(rows, _SLICE_BYTES):
                ngrams, offsets = _extract_ngrams(chunk["text"], order)
                codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 15)
                in_shard = (
                    language % n_shards + (unique_ngrams >> 8) % 256
                ) % n_shards == shard_id
                losses = np.zeros(len(unique_ngrams))
                losses[in_shard] = -np.log(
                    shard_cache.get().probabilities(
                        language, unique_ngrams[in_shard], order
                    )
                )
                yield [chunk["doc_id"], segment_sums(losses[codes], offsets, float)]

    losses = scratch.table(
        map_arrow_batches(texts, score_batch, "doc_id long, loss double")
    )
    shard_cache.release()
    return losses
