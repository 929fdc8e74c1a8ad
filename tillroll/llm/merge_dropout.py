"""SentencePiece encoding with BPE dropout, and the corresponding decoding.

Dropping merges exposes a model to many segmentations of the same word (Provilkov et al.,
"BPE-Dropout", 2020). Dropout is decided by a hash of the seed, document, position and piece, so
token ids are deterministic across reruns, task retries and repartitioning.
"""

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, xxhash64

from tillroll.llm.arrays import mix64, lengths_to_offsets, segment_ids, concat_ranges
from tillroll.llm.batches import (
    WorkerCache,
    get_bytes_and_offsets,
    build_list_array,
    map_arrow_batches,
    map_text_batches,
    split_batch,
)
from tillroll.llm.corpus import select_utf8_texts

_SPACE_MARK = "▁"
_SLICE_BYTES = 256 << 10

# Runs of up to 2 ** _COLUMN_BITS characters use vectorized merging; longer runs use a heap.
_COLUMN_BITS = 6
_NO_PIECE = -1
_NO_MERGE = 1 << 30


def encode_with_dropout(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    place: str | None = None,
) -> DataFrame:
    """Encode documents as ``(doc_id, ids, n_tokens, lossless)`` with a SentencePiece BPE model.

    The model must have byte fallback. Each candidate merge is dropped with probability ``dropout``;
    at 0 the ids match SentencePiece's. Texts are not normalised and a literal U+2581 is encoded as
    byte tokens, so the ids decode to the original text; ``lossless`` reports this round-trip check.

    Returns one row per input row, without a shuffle. Rows with the same id and text get the same
    token ids unless they differ in ``place``, an optional integer column that is also included in
    the output. Null or empty text produces no tokens. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model_cache = WorkerCache(
        docs.sparkSession, PieceModel, Path(model_path).read_bytes()
    )
    key_cols = ["doc_id", place] if place else ["doc_id"]

    def encode_batch(batch: pa.RecordBatch) -> list:
        model = model_cache.get()
        texts = batch["text"].to_pylist()
        ids, offsets = model.encode(
            texts, batch["_key"].to_numpy().view(np.uint64), dropout
        )
        lossless = [
            decoded == text for decoded, text in zip(model.decode(ids, offsets), texts)
        ]
        return [
            *batch.select(key_cols).columns,
            build_list_array(ids, offsets),
            np.diff(offsets),
            lossless,
        ]

    texts = select_utf8_texts(docs, *(col(name).cast("long") for name in key_cols[1:]))
    key_schema = ", ".join(f"`{name}` long" for name in key_cols)
    schema = f"{key_schema}, ids array<int>, n_tokens long, lossless boolean"
    keyed_texts = texts.withColumn("_key", xxhash64(lit(seed), *key_cols))
    return map_text_batches(keyed_texts, encode_batch, schema, _SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``.

    Null or empty id arrays decode to an empty string. Control ids are skipped. The unknown id,
    out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    model_cache = WorkerCache(
        encoded.sparkSession, PieceModel, Path(model_path).read_bytes()
    )

    def decode_batch(batch: pa.RecordBatch) -> list:
        ids = batch["ids"].flatten().fill_null(_NO_PIECE).to_numpy()
        return [
            batch["doc_id"],
            model_cache.get().decode(ids, lengths_to_offsets(batch["size"].to_numpy())),
        ]

    ids = coalesce(col("ids").cast("array<int>"), array())
    return map_arrow_batches(
        encoded.select(
            col("doc_id").cast("long"), ids.alias("ids"), size(ids).alias("size")
        ),
        lambda batch: map(
            decode_batch, split_batch(batch, batch["size"].to_numpy(), _SLICE_BYTES)
        ),
        "doc_id long, text string",
    )


class PieceModel:
    """A BPE model stored as lookup arrays. Two pieces merge if their concatenation is a piece."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.size = len(model)
        self.unknown = model.unk_id()
        self.prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        self.byte_ids = np.array(
            [model[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        if self.unknown in self.byte_ids:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes[self.unknown] = "�".encode()
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )

        self.character_ids = np.full(0x110000, self.unknown, np.int32)
        merges, char_bigrams = {}, set()
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                char_bigrams.add(ord(piece[split - 1]) << 21 | ord(piece[split]))
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] * self.size + vocab[piece[split:]]] = (
                        piece_id
                    )
        self.neighbours = pd.Index(sorted(char_bigrams), dtype=np.int64)
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        # Both products and priorities end with a sentinel for failed lookups (index -1).
        self.products = np.array([*merges.values(), _NO_PIECE], np.int32)
        scores = [-model.get_score(piece_id) for piece_id in range(self.size)]
        ranks = np.unique(scores, return_inverse=True)[1]
        self.priorities = np.append(ranks << _COLUMN_BITS, _NO_MERGE).astype(np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.products[
            self.pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``keys`` seed each text's dropout."""
        texts = [text and self.prefix + text for text in texts]
        joined_text = "".join(texts)
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        offsets = lengths_to_offsets(lengths)

        # Split at character bigrams that occur in no piece, since no merge can span them.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(code_points[:-1] << 21 | code_points[1:]) < 0
        )
        is_boundary[offsets] = True
        position_keys = np.repeat(keys, lengths) + (
            concat_ranges(0, lengths) * self.size
        ).view(np.uint64)
        queue = _MergeQueue(
            self, self.character_ids[code_points], position_keys, dropout
        )
        queue.merge_runs(np.flatnonzero(is_boundary))

        token_starts = np.flatnonzero(queue.symbols != _NO_PIECE)
        ids = queue.symbols[token_starts]
        offsets = np.searchsorted(token_starts, offsets)
        unknown_indices = np.flatnonzero(ids == self.unknown)
        fallback_bytes = [
            joined_text[pos].encode() for pos in token_starts[unknown_indices].tolist()
        ]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[unknown_indices] = [
            len(char_bytes) for char_bytes in fallback_bytes
        ]
        ids = np.repeat(ids, token_counts)
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return ids, lengths_to_offsets(token_counts)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        data, byte_offsets = get_bytes_and_offsets(self.spellings.take(ids))
        texts = np.split(data, byte_offsets[offsets[1:-1]])
        return [
            str(text.data, "utf-8", "replace").removeprefix(self.prefix)
            for text in texts
        ]


class _MergeQueue:
    """Applies BPE merges with dropout to a linked list of symbols, best score first, then leftmost.

    Each symbol and its candidate merge with the next symbol are stored at the position of its first
    character. A dropped candidate is not retried; a new one is created when either symbol changes.
    """

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.keys = keys
        self.skip_below = np.uint64(round(dropout * (1 << 32)))
        self.candidates = np.full(len(symbols), _NO_PIECE, np.int32)
        self.following = np.arange(1, len(symbols) + 1)
        self.preceding = np.arange(-1, len(symbols))

    def merge_runs(self, boundaries: np.ndarray) -> None:
        """Apply merges within each run of characters between consecutive boundaries."""
        self.candidates[:-1] = self.model.merged(self.symbols[:-1], self.symbols[1:])
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        min_length = 2
        for max_length in (4, 8, 16, 1 << _COLUMN_BITS):
            bucket = np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
            if len(bucket):
                self._merge_side_by_side(starts[bucket], lengths[bucket])
            min_length = max_length + 1
        for run in np.flatnonzero(lengths >= min_length):
            self._merge_from_heap(int(boundaries[run]), int(boundaries[run + 1]))

    def _merge_side_by_side(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Process every run's best candidate per vectorized step. Each queue is a matrix column."""
        priorities = self.model.priorities
        ends = starts + lengths
        n_runs = len(starts)
        queues = np.full((lengths.max(), n_runs), _NO_MERGE, np.int32)
        entries = queues.ravel()

        def enqueue(
            runs: np.ndarray, positions: np.ndarray, pieces: np.ndarray
        ) -> None:
            offsets = positions - starts[runs]
            entries[offsets * n_runs + runs] = priorities[pieces] | offsets

        positions = concat_ranges(starts, lengths - 1)
        enqueue(segment_ids(lengths - 1), positions, self.candidates[positions])
        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            offsets = best[runs] & np.int64((1 << _COLUMN_BITS) - 1)
            slots, positions = offsets * n_runs + runs, starts[runs] + offsets
            entries[slots] = _NO_MERGE
            accepted = np.flatnonzero(self._survives(positions))
            runs, slots, positions = (
                runs[accepted],
                slots[accepted],
                positions[accepted],
            )
            entries[slots + (self.following[positions] - positions) * n_runs] = (
                _NO_MERGE
            )
            next_positions = self._join(positions)
            has_left = np.flatnonzero(slots >= n_runs)
            has_right = np.flatnonzero(next_positions < ends[runs])
            positions = np.concatenate(
                [self.preceding[positions[has_left]], positions[has_right]]
            )
            enqueue(
                np.concatenate([runs[has_left], runs[has_right]]),
                positions,
                self._propose(positions),
            )

    def _merge_from_heap(self, start: int, end: int) -> None:
        heap: list[tuple[int, int, int]] = []

        def enqueue(positions: np.ndarray) -> None:
            positions = positions[
                (self.candidates[positions] != _NO_PIECE) & self._survives(positions)
            ]
            pieces = self.candidates[positions]
            for entry in zip(
                self.model.priorities[pieces].tolist(),
                positions.tolist(),
                pieces.tolist(),
            ):
                heapq.heappush(heap, entry)

        enqueue(np.arange(start, end - 1))
        while heap:
            _, pos, piece = heapq.heappop(heap)
            if self.symbols[pos] == _NO_PIECE or self.candidates[pos] != piece:
                continue
            has_right = self._join(pos) < end
            self.candidates[pos] = _NO_PIECE
            changed_positions = np.array([self.preceding[pos], pos])[
                [pos > start, has_right]
            ]
            self._propose(changed_positions)
            enqueue(changed_positions)

    def _survives(self, positions: np.ndarray) -> np.ndarray:
        return (
            mix64(self.keys[positions] + self.candidates[positions].view(np.uint32))
            >> 32
            >= self.skip_below
        )

    def _join(self, positions):
        """Apply the candidate merges at ``positions`` and return the next symbols' positions."""
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self.candidates[positions],
            _NO_PIECE,
        )
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        return next_positions

    def _propose(self, positions: np.ndarray) -> np.ndarray:
        pieces = self.model.merged(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        self.candidates[positions] = pieces
        return pieces
