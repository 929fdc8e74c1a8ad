"""Downweight exact and near duplicates so they do not skew per-language statistics."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    xxhash64,
)

from tillroll.llm.batches import map_text_batches
from tillroll.llm.corpus import select_texts
from tillroll.llm.words import hash_words, window_hashes
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

# The "marks" column holds a text's smallest shingle hashes (a bottom-k MinHash signature), so near
# duplicates share most of them.
SHINGLE_WORDS = 5
HASHES_PER_TEXT = 16

# A hash is common if it occurs in at least this number and fraction of a language's distinct texts.
COMMON_TEXTS = 10
COMMON_SHARE = 0.01


def compute_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, weight)`` for duplicates. Other documents have an implicit weight of 1.

    IDs must be unique. Among identical texts in a language, all but the lowest ID get weight 0. A
    distinct text is a near duplicate if most of its MinHash values are common and also occur in a
    document with a lower ID. A language's near duplicates split a total weight of 1. MinHash only
    estimates similarity, so it never reduces a weight to 0.
    """
    with Intermediates() as scratch:
        signatures = scratch.table(_compute_signatures(docs))
        digest_groups = signatures.groupBy("language", "digest").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
        duplicate_groups = scratch.table(digest_groups.filter(col("n") > 1).drop("n"))
        signatures = join_dimension(
            signatures,
            duplicate_groups,
            ["language", "digest"],
            "left",
            spread_by="doc_id",
        )
        is_duplicate = col("doc_id") > coalesce("first", "doc_id")
        exact_weights = signatures.filter(is_duplicate).select(
            "doc_id", lit(0.0).alias("weight")
        )
        return materialize(
            exact_weights.union(
                _compute_near_duplicate_weights(
                    signatures.filter(~is_duplicate), scratch
                )
            )
        )


def _compute_signatures(docs: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        words = hash_words(batch["text"])
        shingles = np.split(
            window_hashes(words.hashes, SHINGLE_WORDS), words.offsets[1:-1]
        )
        distinct_shingles = (
            np.unique(hashes[: 1 - SHINGLE_WORDS]).view(np.int64) for hashes in shingles
        )
        return [
            batch["doc_id"],
            batch["language"],
            [
                hashlib.sha256(text).digest()
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            [hashes[:HASHES_PER_TEXT] for hashes in distinct_shingles],
        ]

    texts = select_texts(docs, xxhash64(col("lang").cast("string")).alias("language"))
    return map_text_batches(
        texts,
        hash_batch,
        "doc_id long, language long, digest binary, marks array<long>",
    )


def _compute_near_duplicate_weights(
    signatures: DataFrame, scratch: Intermediates
) -> DataFrame:
    minhashes = signatures.select(
        "doc_id",
        "language",
        size("marks").alias("n_marks"),
        explode("marks").alias("mark"),
    )
    shared_hashes = (
        minhashes.groupBy("language", "mark")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .filter(col("n") >= COMMON_TEXTS)
    )
    common_hashes = scratch.table(
        shared_hashes.join(signatures.groupBy("language").count(), "language")
        .filter(col("n") >= COMMON_SHARE * col("count"))
        .select("language", "mark", "first")
    )
    near_duplicates = scratch.table(
        join_dimension(
            minhashes, common_hashes, ["language", "mark"], spread_by="doc_id"
        )
        .groupBy("doc_id", "language", "n_marks")
        .agg(count_if(col("doc_id") > col("first")).alias("n_copied"))
        .filter(2 * col("n_copied") > col("n_marks"))
    )
    language_weights = scratch.table(
        near_duplicates.groupBy("language").agg((1 / count("*")).alias("weight"))
    )
    return join_dimension(
        near_duplicates, language_weights, "language", spread_by="doc_id"
    ).select("doc_id", "weight")
