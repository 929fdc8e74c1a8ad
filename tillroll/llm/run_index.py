"""A run-length compressed Burrows-Wheeler transform (BWT) index of a bounded set of byte strings.

As in Gagie, Navarro and Prezza's r-index (2018), the suffix array is sampled only at both ends of
each BWT run, so the sample count grows with the amount of distinct content, not the total length.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import sliding_uint64, run_start_mask

# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1


class RunIndex(NamedTuple):
    """The run-length encoded BWT of ``text``, a concatenation of separator-terminated strings.

    Run ``i`` is ``symbols[i]`` repeated ``lengths[i]`` times. The suffixes in its first and last
    rows start at ``firsts[i]`` and ``lasts[i]``. Separators never match, so each is its own run.
    """

    text: np.ndarray
    starts: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray
    ) -> "RunIndex":
        """Index the strings delimited by ``offsets``, adding those flagged ``repeated`` twice."""
        text = np.insert(data, offsets[1:], SEPARATOR)
        starts = offsets + np.arange(len(offsets))
        suffixes = suffix_array(text)
        # A duplicate's suffixes sort next to the original's, so they can be repeated in place.
        copy_counts = np.repeat(repeated.astype(np.int8) + 1, np.diff(starts))
        rows = np.repeat(suffixes, copy_counts[suffixes])
        bwt = text[rows - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt == SEPARATOR))
        lengths = np.diff(run_starts, append=len(rows))
        return cls(
            text,
            starts,
            bwt[run_starts],
            lengths,
            rows[run_starts],
            rows[run_starts + lengths - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        A suffix's longest match is in an adjacent row. Within a run, both suffixes are preceded by
        the same byte, so their match continues one that starts earlier. New matches therefore start
        only at sampled rows, and a single pass over the text propagates them forward.
        """
        prev_suffixes = self.lasts[:-1]
        next_suffixes = self.firsts[1:]
        lcp = self._common_lengths(prev_suffixes, next_suffixes)
        positions = np.arange(len(self.text))
        match_ends = positions.copy()
        np.maximum.at(match_ends, prev_suffixes, prev_suffixes + lcp)
        np.maximum.at(match_ends, next_suffixes, next_suffixes + lcp)
        return np.maximum.accumulate(match_ends) - positions

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge matches of at least ``min_length`` into ``(string index, start, end)`` spans."""
        lengths = self.matching_statistics()
        starts = np.flatnonzero(lengths >= min_length)
        ends = starts + lengths[starts]
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = starts[1:] > ends[:-1]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        string_indices = np.searchsorted(self.starts, starts, "right") - 1
        return (
            string_indices,
            starts - self.starts[string_indices],
            ends - self.starts[string_indices],
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes.

        Compares eight bytes at a time and stops at string boundaries.
        """
        words = sliding_uint64(self.text).copy()
        ends = np.repeat(self.starts[1:] - 1, np.diff(self.starts))
        max_lengths = np.minimum(ends[left] - left, ends[right] - right)
        lengths = np.zeros(len(left), np.int64)
        active, depth = np.arange(len(left)), 0
        while len(active):
            diff_bits = words[left[active] + depth] ^ words[right[active] + depth]
            lengths[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            depth += 8
            active = active[(diff_bits == 0) & (max_lengths[active] > depth)]
        return np.minimum(lengths, max_lengths)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes in each pass."""
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"An index holds at most {MAX_BYTES} bytes")
    depth, padded = 4, np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(3, np.int64)]
    )
    keys = sum(
        padded[step : step + size] << 9 * (depth - 1 - step) for step in range(depth)
    )
    # The empty suffix has rank 0.
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    rows, suffixes = np.arange(size), np.arange(size)
    while len(rows):
        keys = np.sort(keys << _BITS | suffixes)
        order[rows] = suffixes = keys & MAX_BYTES
        is_group_start = run_start_mask(keys >> _BITS)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            (rows + 1) * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied] << _BITS | ranks[suffixes + depth]
        depth *= 2
    return order
