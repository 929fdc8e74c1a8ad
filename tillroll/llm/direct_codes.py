"""Directly addressable codes: variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Level 0 holds the low bits of every value. A continuation bitmap flags values that have more bits.
The number of set bits before a value (its rank) is its index in the next level.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

# Number of 64-bit bitmap words per rank directory entry.
WORDS_PER_RANK = 8


class Level(NamedTuple):
    """Packed ``width``-bit chunks that never cross word boundaries. The last level has no bitmap."""

    width: int
    size: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indexes: np.ndarray) -> np.ndarray:
        word_idx, slot = np.divmod(indexes, 64 // self.width)
        return self.chunks[word_idx] >> _chunk_shifts(self.width)[slot] & np.uint64(
            (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        chunks = (self.chunks[:, None] >> _chunk_shifts(self.width)).astype(np.uint32)
        return chunks.ravel()[: self.size] & np.uint32((1 << self.width) - 1)

    def follow(self, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation mask and the next-level indexes of the values that continue."""
        word_idx = indexes // 64
        bit_mask = np.uint64(1) << (indexes % 64).astype(np.uint64)
        has_next = self.continues[word_idx] & bit_mask != 0
        word_idx = word_idx[has_next]
        bit_mask = bit_mask[has_next]
        ranks = self.ranks[word_idx // WORDS_PER_RANK].astype(np.int64)
        ranks += np.bitwise_count(self.continues[word_idx] & (bit_mask - np.uint64(1)))
        for lookback in range(1, WORDS_PER_RANK):
            in_block = word_idx % WORDS_PER_RANK >= lookback
            ranks[in_block] += np.bitwise_count(
                self.continues[word_idx[in_block] - lookback]
            )
        return has_next, ranks


class DirectCodes:
    """A sequence of unsigned 32-bit integers, read in place from a buffer of 64-bit words.

    The buffer holds the number of levels, followed by each level's width, size, chunks, bitmap and
    rank directory. The last level omits the bitmap and rank directory.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.levels: list[Level] = []
        offset = 1
        for levels_left in range(int(words[0]), 0, -1):
            width, size = words[offset : offset + 2].tolist()
            bitmap_words = -(-size // 64) if levels_left > 1 else 0
            lengths = [
                -(-size // (64 // width)),
                bitmap_words,
                -(-bitmap_words // WORDS_PER_RANK),
            ]
            bounds = (offset + 2 + lengths_to_offsets(lengths)).tolist()
            self.levels.append(
                Level(width, size, *(words[a:b] for a, b in zip(bounds, bounds[1:])))
            )
            offset = bounds[-1]

    @classmethod
    def encode(
        cls, values: np.ndarray, widths: list[int] | None = None
    ) -> "DirectCodes":
        """Encode ``values`` with the given chunk widths, defaulting to the most compact widths."""
        remaining = values.astype(np.uint32, copy=False)
        widths = widths or _find_optimal_widths(remaining)
        if int(remaining.max(initial=0)) >> sum(widths):
            raise ValueError(f"Chunks of {widths} bits cannot hold {remaining.max()}")
        parts = [np.array([len(widths)], np.uint64)]
        for depth, width in enumerate(widths, 1):
            parts += [
                np.array([width, len(remaining)], np.uint64),
                _pack(remaining, width),
            ]
            if depth < len(widths):
                high_bits = remaining >> np.uint32(width)
                parts += _build_bitmap_and_ranks(has_next := high_bits != 0)
                remaining = high_bits.compress(has_next)
        return cls(np.concatenate(parts))

    def __len__(self) -> int:
        return self.levels[0].size

    def take(self, indexes) -> np.ndarray:
        """Return the values at ``indexes``. A lookup at any position reads a few words per level."""
        indexes = np.asarray(indexes, np.int64)
        if len(indexes) and not 0 <= indexes.min() <= indexes.max() < len(self):
            raise IndexError(f"There are only {len(self)} values")
        values = self.levels[0].chunks_at(indexes)
        pending, shift = np.arange(len(indexes)), 0
        for level, next_level in zip(self.levels, self.levels[1:]):
            has_next, indexes = level.follow(indexes)
            pending = pending[has_next]
            shift = shift + level.width
            values[pending] |= next_level.chunks_at(indexes) << np.uint64(shift)
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank lookups."""
        values = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            high_bits = values << np.uint32(level.width)
            values = level.all_chunks()
            continuation_bits = np.unpackbits(
                level.continues.view(np.uint8), bitorder="little"
            )
            values[np.flatnonzero(continuation_bits.view(bool))] |= high_bits
        return values


def _chunk_shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=np.uint64) * np.uint64(width)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    shifts = _chunk_shifts(width)
    words = np.zeros(-(-len(values) // len(shifts)), np.uint64)
    chunks = values & np.uint32((1 << width) - 1)
    for slot, shift in enumerate(shifts):
        slot_chunks = chunks[slot :: len(shifts)]
        words[: len(slot_chunks)] |= slot_chunks << shift
    return words


def _build_bitmap_and_ranks(mask: np.ndarray) -> list[np.ndarray]:
    bitmap = np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view(
        "<u8"
    )
    word_ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1]
    return [bitmap, word_ranks[::WORDS_PER_RANK].astype(np.uint64)]


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the most compact widths by dynamic programming over level start bits, highest first."""
    num_bits = max(1, int(values.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        size = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = []
        for high, (cost, widths) in best.items():
            bitmap_cost = 1 + 1 / WORDS_PER_RANK if widths else 0
            chunk_cost = 64 / (64 // (high - low))
            candidates.append(
                (cost + size * (chunk_cost + bitmap_cost), [high - low, *widths])
            )
        best[low] = min(candidates)
    return best[0][1]
