"""Count WordPiece tokens in linear time without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), but stores only the
length of each node's list of failure pops.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tillroll.llm.arrays import segment_sums
from tillroll.llm.batches import WorkerCache, map_text_batches
from tillroll.llm.corpus import select_utf8_texts
from tillroll.llm.words import WordMemo

CONTINUATION = "##"

_SLICE_BYTES = 3 << 20
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")
_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, n_unknown)`` using greedy longest-match WordPiece.

    Words are split on whitespace, and each punctuation mark counts as a word. Continuation pieces
    start with ``##``. A word that cannot be tokenized counts as one unknown token; there is no
    word length limit. Every row produces a result regardless of its id, and null or empty text
    has zero counts. Other columns are ignored. No shuffle is required.
    """
    counter = WorkerCache(docs.sparkSession, _word_counter, list(vocabulary))

    def count_batch(batch: pa.RecordBatch) -> list:
        counts, offsets = counter.get()(batch["text"])
        counts_by_metric = counts.flatten().to_numpy().reshape(-1, 3).T
        return [
            batch["doc_id"],
            *(segment_sums(values, offsets) for values in counts_by_metric),
        ]

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_text_batches(select_utf8_texts(docs), count_batch, schema, _SLICE_BYTES)


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line), WordPiece tokenizer JSON, or a ``.model``.

    SentencePiece marks word-initial pieces, so its unmarked pieces are treated as continuations.
    """
    if path.endswith(".json"):
        return list(
            json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
        )
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(index)
        for index in range(len(model))
        if not (
            model.is_byte(index) or model.is_control(index) or model.is_unknown(index)
        )
    ]
    return [piece[1:] if piece[0] == "▁" else CONTINUATION + piece for piece in pieces]


class LongestMatchAutomaton:
    """A WordPiece trie that follows a failure link on a mismatch instead of backtracking.

    A node's failure link points to the suffix that remains after removing the greedily matched
    pieces from the start of its text. ``popped`` holds the number of pieces removed.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self._link(parent, character, node)
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_pieces = _WORD_ROOT, 0
        for character in word:
            while character not in children[node]:
                n_pieces += popped[node]
                if (node := failure[node]) is None:
                    return None
            node = children[node][character]
        while node != _CONTINUATION_ROOT:
            n_pieces += popped[node]
            if (node := failure[node]) is None:
                return None
        return n_pieces

    def _insert(self, piece: str) -> int:
        node = _CONTINUATION_ROOT if piece.startswith(CONTINUATION) else _WORD_ROOT
        for character in piece.removeprefix(CONTINUATION):
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, parent: int, character: str, node: int) -> None:
        fallback = self.failure[parent]
        n_pieces = self.popped[parent]
        while fallback is not None and character not in self.children[fallback]:
            fallback, n_pieces = (
                self.failure[fallback],
                n_pieces + self.popped[fallback],
            )
        if fallback is not None:
            self.failure[node], self.popped[node] = (
                self.children[fallback][character],
                n_pieces,
            )


def _word_counter(vocabulary: list[str]) -> WordMemo:
    automaton = LongestMatchAutomaton(vocabulary)

    def compute_counts(raw_word: str) -> tuple[int, int, int]:
        counts = [
            automaton.count(word) or 0 for word in _WORD_PATTERN.findall(raw_word)
        ]
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown

    return WordMemo(
        lambda words: [compute_counts(word) for word in words], pa.list_(pa.int32(), 3)
    )
