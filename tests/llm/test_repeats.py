import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    assign_sparse_ids,
    make_messy_documents,
)
from tests.support import assert_rows_equal
from tillroll.llm.batches import get_bytes_and_offsets
from tillroll.llm.queries import repeated_passages
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.run_index import RunIndex, suffix_array


def reference_repeated_spans(texts, length: int) -> list[tuple]:
    """Find repeated spans by brute force and return ``(doc_id, n_bytes, spans, kept)`` rows."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(content: bytes) -> list[int]:
        return [
            hash(content[pos : pos + length])
            for pos in range(len(content) - length + 1)
        ]

    window_counts = Counter(
        window for content in encoded_texts.values() for window in hash_windows(content)
    )
    rows = []
    for doc_id, content in encoded_texts.items():
        repeat_mask = bytearray(len(content))
        for pos, window in enumerate(hash_windows(content)):
            if window_counts[window] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        rows.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(b for b, masked in zip(content, repeat_mask) if not masked),
            )
        )
    return rows


def build_run_index(strings: list[bytes], repeated: list[bool]) -> RunIndex:
    return RunIndex.build(*get_bytes_and_offsets(pa.array(strings)), np.array(repeated))


def test_run_index_computes_bwt_and_matching_statistics():
    rng = random.Random(1)
    for _ in range(150):
        strings = [bytes(rng.choices(b"aaab\0", k=rng.randrange(25))) for _ in range(3)]
        text = b"".join(string + b"\xff" for string in strings)
        suffix_offsets = sorted(range(len(text)), key=lambda pos: text[pos:])
        index = build_run_index(strings, [False] * 3)
        assert suffix_array(index.text).tolist() == suffix_offsets
        assert np.repeat(index.symbols, index.lengths).tolist() == [
            text[pos - 1] for pos in suffix_offsets
        ]

        suffixes = [
            string[pos:] for string in strings for pos in range(len(string) + 1)
        ]
        match_lengths = [
            max(
                len(commonprefix([suffix, other]))
                for other in suffixes[:pos] + suffixes[pos + 1 :]
            )
            for pos, suffix in enumerate(suffixes)
        ]
        assert index.matching_statistics().tolist() == match_lengths
        match_lengths[: len(strings[0])] = range(len(strings[0]), 0, -1)
        assert (
            build_run_index(strings, [True, False, False])
            .matching_statistics()
            .tolist()
            == match_lengths
        )


def test_near_duplicates_add_few_bwt_runs():
    text = generate_text(1, 500).encode()
    variants = [text[:pos] + b"!" + text[pos:] for pos in range(0, 2_000, 50)]
    base_index = build_run_index([text], [False])
    variants_index = build_run_index(variants, [False] * 40)
    assert len(variants_index.symbols) < 1.5 * len(base_index.symbols)


@pytest.mark.parametrize(("length", "max_anchor_bytes"), [(5, 1 << 20), (50, 400)])
def test_repeated_spans_match_brute_force_reference(
    shuffling_spark, length, max_anchor_bytes
):
    shared_passage = generate_text("passage", 40)
    repeated_passage = generate_text("twice", 30)
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            *["a" * length, "b" * (length + 1), "c" * (length - 1), "c" * (length - 1)],
            *[
                "d" * 5_000,
                "0123456789" * 6,
                "é😀" * 300,
                f"{repeated_passage} AND {repeated_passage}",
            ],
            # Matches must not span documents: concatenated, the first two would duplicate the third.
            *[
                generate_text("split", 12)[:40],
                generate_text("split", 12)[40:],
                generate_text("split", 12),
            ],
            generate_text("long", 50_000) + shared_passage,
            *[generate_text("copied", 50)] * 20,
            *(
                f"{generate_text(n, n % 9)} {shared_passage} {generate_text(-n, n % 7)}"
                for n in range(60)
            ),
        ]
    )
    actual_df = remove_repeats(
        make_messy_documents(shuffling_spark, texts.items()), length, max_anchor_bytes
    )
    assert_rows_equal(actual_df, reference_repeated_spans(texts, length))


def test_removes_repeated_passages_from_sample_data(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_repeated_spans(
            load_sample_texts(sample_data), 400
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_data), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
