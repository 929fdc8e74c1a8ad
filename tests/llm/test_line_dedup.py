import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    NO_COALESCE_CONF,
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_reference_query,
    documents,
    assign_sparse_ids,
    make_messy_documents,
)
from tests.support import assert_rows_equal, session_settings
from tillroll.llm.line_dedup import drop_shared_lines, compute_keep_bitmaps
from tillroll.llm.queries import shared_lines


def reference_line_dedup(
    texts: dict, min_documents: int, keep_first: bool
) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[ascii_lower(line.strip(" \t\r\x0b\x0c"))].append(
                (doc_id, position)
            )
    dropped = set()
    for key, occurrences in occurrences_by_line.items():
        if key and len({doc_id for doc_id, _ in occurrences}) >= min_documents:
            dropped.update(occurrences[1:] if keep_first else occurrences)
    return [
        (
            n,
            text
            and "\n".join(
                x for i, x in enumerate(text.split("\n")) if (n, i) not in dropped
            ),
        )
        for n, text in texts.items()
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_lines_that_meet_document_frequency_threshold(
    shuffling_spark, keep_first
):
    rng = random.Random(1)
    lines = ["Home", " home\r", "\x0bHOME\t", "home ", "ÉA", "Éa", "éa", "", " "]
    lines += [f"line {n}" for n in range(90)]
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            "only here\n" * 9,
            "\n".join(f"line {n % 7_000}" for n in range(50_000)),
            *("\n".join(["Home", *rng.choices(lines, k=n % 9)]) for n in range(60)),
        ]
    )
    docs = make_messy_documents(shuffling_spark, texts.items())
    with session_settings(shuffling_spark, NO_COALESCE_CONF):
        deduped_df = drop_shared_lines(docs, 3, keep_first=keep_first)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), reference_line_dedup(texts, 3, keep_first)
    )


def test_bitmap_run_length_encodes_kept_lines(spark):
    docs = documents(spark, [(1, "a\nb\nx\nx\nc"), (2, "x"), (3, None)])
    runs = [{"start": 0, "length": 3}, {"start": 4, "length": 1}]
    assert_rows_equal(
        compute_keep_bitmaps(docs, 2, keep_first=True),
        [(1, 5, 1, runs), (2, 1, 1, []), (3, 1, 0, [{"start": 0, "length": 1}])],
    )


def test_sample_matches_reference_query(spark, sample_data):
    assert_rows_equal(
        shared_lines(spark, sample_data),
        run_reference_query("shared_lines", sample_data),
    )
