"""Vectorized word splitting for batches of text. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillroll.llm.batches import get_bytes_and_offsets

MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 4096

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The flattened words of a batch of texts; the words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    byte_starts: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(texts: pa.Array) -> HashedWords:
    """Compute a 64-bit hash of each word over all of its bytes."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word_byte = word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64(data)
    heads = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    n_tails = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tails)
    tail_offsets = 8 * concat_ranges(1, n_tails)
    tails = (
        chunks[starts[word_indices] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - tail_offsets, 8)]
    )
    hashes[long_words] += segment_sums(
        mix64(mix64(tails) + tail_offsets.view(np.uint64)),
        lengths_to_offsets(n_tails),
        np.uint64,
    )
    return HashedWords(hashes, starts, lengths, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words starting at each word, zero-padded at the end."""
    windows = hashes.copy()
    for step in range(1, width):
        windows *= GOLDEN_GAMMA
        windows ^= windows >> 32
        windows[:-step] += hashes[step:]
    return mix64(windows)


class WordMemo:
    """Applies an expensive per-word function to texts, evaluating it once per distinct word.

    Results are cached by 64-bit word hash up to ``MEMO_BYTES``, by which point the cache holds
    all frequent words. Uncached words are then recomputed in each batch that contains them.
    """

    def __init__(self, compute: Callable[[list[str]], list], result_type: pa.DataType):
        self._compute = compute
        self._sorted_hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)
        self._results = pa.array([], result_type)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every word and the word offsets of each text."""
        words = hash_words(texts)
        codes, unique_hashes = pd.factorize(words.hashes, sort=True, size_hint=1 << 16)
        positions = np.searchsorted(self._sorted_hashes, unique_hashes)
        is_new = (
            np.searchsorted(self._sorted_hashes, unique_hashes, "right") == positions
        )

        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        new_indices = word_indices[is_new]
        computed = self._computed(
            texts, words.byte_starts[new_indices], words.byte_lengths[new_indices]
        )
        results = pa.concat_arrays([self._results, *computed])
        rows = len(self._results) - 1 + np.cumsum(is_new)
        rows[~is_new] = self._rows[positions[~is_new]]

        if (
            results.nbytes + self._sorted_hashes.nbytes + self._rows.nbytes
            <= MEMO_BYTES
        ):
            self._sorted_hashes = np.insert(
                self._sorted_hashes, positions[is_new], unique_hashes[is_new]
            )
            self._rows, self._results = (
                np.insert(self._rows, positions[is_new], rows[is_new]),
                results,
            )
        return results.take(rows).take(codes), words.offsets

    def _computed(
        self, texts: pa.Array, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator:
        data = get_bytes_and_offsets(texts)[0].tobytes()
        ends = starts + lengths
        for batch_start in range(0, len(starts), _WORDS_PER_CALL):
            batch_slice = slice(batch_start, batch_start + _WORDS_PER_CALL)
            spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
            words = [data[start:end].decode() for start, end in spans]
            yield pa.array(self._compute(words), self._results.type)
