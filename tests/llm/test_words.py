import random

import pyarrow as pa

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, words_of
from tillroll.llm import words
from tillroll.llm.batches import split_text_batch


def test_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices("aaaaaaab\0 ", k=rng.randrange(60))) for _ in range(900)
    ]
    hashed = words.hash_words(pa.array(["skipped", *texts])[1:])
    expected_words = [word for text in texts for word in words_of(text)]
    assert (hashed.offsets[1:] - hashed.offsets[:-1]).tolist() == [
        *map(len, map(words_of, texts))
    ]
    assert hashed.byte_lengths.tolist() == [
        len(word.encode()) for word in expected_words
    ]
    assert (
        len(set(zip(expected_words, hashed.hashes)))
        == len(set(expected_words))
        == len(set(hashed.hashes))
    )


def test_word_memo_returns_all_results_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 600)
    memo = words.WordMemo(lambda batch: [word.upper() for word in batch], pa.string())
    for texts in (
        [""],
        [generate_text(1, 40), "x"],
        [generate_text(2, 40), generate_text(1, 40)],
    ):
        results, offsets = memo(pa.array(texts))
        rebuilt = [
            " ".join(results[start:end].to_pylist())
            for start, end in zip(offsets, offsets[1:])
        ]
        assert rebuilt == [text.upper() for text in texts]


def test_split_text_batch_preserves_rows_without_splitting_texts():
    texts = ["", "a" * 25, "bbb", "", "cccc", "d" * 9, ""]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batch(pa.record_batch({"text": texts}), 10)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < 10 for batch in batches)
