import random
import re

from pyspark.sql.functions import col, xxhash64

from tests.llm.support import EDGE_CASE_TEXTS, make_messy_documents
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples
from tillroll.llm import fingerprints
from tillroll.llm.fingerprints import (
    compare_sketches,
    serialize_sketch,
    build_sketch,
    subtract_fingerprints,
)
from tillroll.session import create_small_dataframe


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def paragraphs_of(text: str | None) -> set[str]:
    paragraphs = set()
    for remaining in (text or "").split("\n"):
        while remaining:
            end = 256
            for in_terminator in (False, True):
                while (
                    end < len(remaining)
                    and (remaining[end] in ".!?。！？") == in_terminator
                ):
                    end += 1
            paragraphs.add(remaining[:end])
            remaining = remaining[end:]
    return paragraphs


def digests(spark, paragraphs: set[str]) -> dict[str, int]:
    df = create_small_dataframe(
        spark, [(paragraph,) for paragraph in paragraphs], "paragraph string"
    )
    return dict(collect_tuples(df.select("paragraph", xxhash64("paragraph"))))


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [(a, b) for a in EDGE_CASE_TEXTS[:5] for b in EDGE_CASE_TEXTS[:5]] + [
        ("a\nb\na\n", "b\na")
    ]
    for size in range(1, 80):
        pairs.append(
            tuple(
                make_numbered_paragraphs(rng.choices(range(size), k=size))
                for _ in range(2)
            )
        )
    pairs.append(
        (
            make_numbered_paragraphs(range(5_000)),
            make_numbered_paragraphs(range(2_000, 6_000)),
        )
    )
    hashes = digests(
        spark, set().union(*(paragraphs_of(text) for pair in pairs for text in pair))
    )

    versions_df = create_small_dataframe(spark, pairs, "old string, new string")
    sketches_df = versions_df.withColumns(
        {name: build_sketch(col(name)) for name in versions_df.columns}
    )
    results = sketches_df.select(compare_sketches("old", "new")).collect()
    for (difference,), pair in zip(results, pairs, strict=True):
        old, new = map(paragraphs_of, pair)
        assert difference.complete
        assert difference.removed == sorted(
            hashes[paragraph] for paragraph in old - new
        )
        assert difference.added == sorted(hashes[paragraph] for paragraph in new - old)
        assert difference.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
    assert results[0][0].width == fingerprints.SKETCH_WIDTH
    assert results[-1][0].width == 4096


def test_long_paragraphs_split_losslessly_at_sentence_boundaries(spark):
    texts = [
        "a" * 255 + ".",
        "a. " * 85 + "b?! c\n\nd",
        "😀" * 256 + "。\r字",
        "no end " * 9_000,
    ]
    expected = [
        texts[:1],
        ["a. " * 85 + "b?!", " c", "d"],
        ["😀" * 256 + "。", "\r字"],
        texts[3:],
    ]
    df = create_small_dataframe(
        spark, [(text,) for text in [*texts, None]], "text string"
    )
    result_df = df.select(fingerprints.split_paragraphs(col("text")))
    assert [parts for (parts,) in result_df.collect()] == [*expected, []]


def test_small_edit_to_single_line_text_keeps_similarity_high(spark):
    old = " ".join(f"This is sentence {number}." for number in range(1_000))
    new = old.replace("sentence 500.", "SENTENCE 500.")
    versions_df = create_small_dataframe(spark, [(old, new)], "old string, new string")

    def compare_versions(**options):
        sketches_df = versions_df.withColumns(
            {name: build_sketch(col(name), **options) for name in versions_df.columns}
        )
        return sketches_df.select(compare_sketches("old", "new")).first()[0]

    difference = compare_versions()
    assert len(difference.removed) == len(difference.added) == 1
    assert difference.likeness > 0.95
    assert compare_versions(cut_after=None).likeness == 0


def test_serialized_fingerprints_recover_small_diff_in_long_text(spark):
    old = make_numbered_paragraphs(range(20_000))
    pairs = [
        (old, make_numbered_paragraphs(range(2, 20_001))),
        (old, make_numbered_paragraphs(range(500, 20_000))),
    ]
    serialized_df = create_small_dataframe(
        spark, pairs, "old string, new string"
    ).select(
        *(
            serialize_sketch(build_sketch(col(name))).alias(name)
            for name in ("old", "new")
        )
    )
    serialized_df = create_small_dataframe(
        spark, collect_tuples(serialized_df), "old string, new string"
    )
    small_edit, large_edit = serialized_df.select(
        subtract_fingerprints(col("old"), col("new")), "old"
    ).collect()
    hashes = digests(spark, paragraphs_of(make_numbered_paragraphs([0, 1, 20_000])))
    assert len(small_edit.old) < 2_000
    assert small_edit[0].complete and not large_edit[0].complete
    assert small_edit[0].added == [hashes.pop("Paragraph 20000.")]
    assert small_edit[0].removed == sorted(hashes.values())


def test_edge_case_rows_are_fingerprinted_by_paragraph_set(spark):
    docs = make_messy_documents(
        spark, enumerate([*EDGE_CASE_TEXTS, "x\ny", "y\n\nx\nx"])
    )
    result_df = fingerprints.fingerprint_documents(docs)
    rows = [
        (doc_id, frozenset(paragraphs_of(text)))
        for doc_id, text, *_ in collect_tuples(docs)
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    assert_rows_equal(
        result_df.drop("fingerprint"),
        [(doc_id, len(paragraphs)) for doc_id, paragraphs in rows],
    )
    doc_fingerprints = [row[2] for row in collect_tuples(result_df)]
    paragraph_sets = [row[1] for row in rows]
    assert (
        len(set(zip(doc_fingerprints, paragraph_sets)))
        == len(set(doc_fingerprints))
        == len(set(paragraph_sets))
    )
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0
