"""Word shingle sets as sorted arrays of 64-bit tokens, and a rarest-first token ordering."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from tillroll.llm.batches import map_arrow_batches, split_text_batch
from tillroll.llm.words import hash_words, window_hashes
from tillroll.sources.scratch import Intermediates

MAX_COMMON_SHINGLES = 1 << 19
# A shingle is common if at least this many documents in a COMMON_SAMPLE_BYTES chunk contain it.
COMMON_MIN_DOCUMENTS = 3
COMMON_SAMPLE_BYTES = 24 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingles of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words. A token's
    low 58 bits are a hash; its high 6 bits sort longer shingles first, since long words are rarer.
    """
    words = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Pad each text so that its shingles do not include words from the next text.
    starts = lengths_to_offsets(n_words + width - 1)
    positions = concat_ranges(starts[:-1], n_words)
    hashes = np.zeros(starts[-1], np.uint64)
    lengths = np.zeros(starts[-1] + width, np.uint64)
    hashes[positions], lengths[positions + 1] = words.hashes, words.byte_lengths
    prefix_sums = lengths.cumsum()
    length_keys = np.uint64(63) - np.minimum(
        prefix_sums[width:] - prefix_sums[:-width], np.uint64(63)
    )
    tokens = length_keys << np.uint64(58) | window_hashes(hashes, width) >> np.uint64(6)

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(tokens[start : start + n])
        for start, n in zip(starts.tolist(), counts.tolist())
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def common_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``MAX_COMMON_SHINGLES`` frequent tokens and their log2 frequency levels."""

    def count_shingles(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in split_text_batch(batch, COMMON_SAMPLE_BYTES):
            shingle_batches = (
                shingle_sets(sub_batch["text"], width)
                for sub_batch in split_text_batch(chunk)
            )
            tokens = np.concatenate(
                [np.concatenate(token_sets) for token_sets in shingle_batches]
            )
            tokens.sort()
            lag = COMMON_MIN_DOCUMENTS - 1
            repeated_tokens = tokens[lag:][tokens[lag:] == tokens[:-lag]]
            common_tokens, excess_counts = np.unique(
                repeated_tokens, return_counts=True
            )
            yield [common_tokens.view(np.int64), excess_counts + lag]

    counts = map_arrow_batches(
        texts.select("text"), count_shingles, "token long, n long"
    )
    level = floor(log2(F.sum("n"))).cast("byte").alias("level")
    with Intermediates() as scratch:
        levels = scratch.table(counts.groupBy("token").agg(level))
        remaining_capacity, cutoff_level = MAX_COMMON_SHINGLES, 0
        for level, n_tokens in sorted(
            levels.groupBy("level").count().collect(), reverse=True
        ):
            if (remaining_capacity := remaining_capacity - n_tokens) < 0:
                cutoff_level = level
                break
        top_tokens = levels.where(col("level") > cutoff_level).toArrow()
    return (
        top_tokens["token"].to_numpy().view(np.uint64),
        top_tokens["level"].to_numpy(),
    )


class RarityOrder:
    """A global token ordering that puts common tokens last and breaks ties by token value.

    Any fixed ordering gives exact results. Ordering by rarity only reduces the false-positive
    candidate pairs caused by shared boilerplate.
    """

    def __init__(self, common_tokens: np.ndarray, levels: np.ndarray):
        self._common = pd.Index(common_tokens)
        # The last entry is a sentinel for failed lookups (index -1).
        self._levels = np.append(levels, np.int8(0))

    def sort(self, token_sets: list[np.ndarray]) -> list[np.ndarray]:
        levels = self._levels[self._common.get_indexer(np.concatenate(token_sets))]
        levels_by_set = np.split(
            levels, lengths_to_offsets([len(tokens) for tokens in token_sets])[1:-1]
        )
        return [
            tokens[np.argsort(token_levels, kind="stable")]
            for tokens, token_levels in zip(token_sets, levels_by_set)
        ]
