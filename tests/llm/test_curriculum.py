from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from tests.llm.support import (
    NO_COALESCE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    make_messy_documents,
    words_of,
)
from tests.support import session_settings, collect_tuples
from tillroll.llm.curriculum import apply_training_order, plan_curriculum
from tillroll.llm.queries import curriculum_mix, tiered_schedule


def compute_tiered_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_near_targets(rows: list[tuple]) -> None:
    """Assert that each source's sampled word count is close to its target.

    Rows are ``(source, size, source_size, target, taken)``.
    """
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, sampled_words in rows:
        sizes[source] += size
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_tiered_targets(sizes)
    for source, size, source_size, target, sampled_words in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_words in (0, size, 2 * size, 3 * size)
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_sample_mix_meets_source_targets(spark, sample_data):
    mix = curriculum_mix(spark, sample_data).toArrow()
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in load_sample_texts(sample_data).items()
    }
    assert sorted(collect_tuples(mix.select(["doc_id", "size"]))) == sorted(
        sizes.items()
    )
    assert_near_targets(
        collect_tuples(mix.select(["source", "size", "source_size", "target", "taken"]))
    )


def test_plan_is_independent_of_partitioning_with_edge_cases_and_small_sources(
    spark, shuffling_spark
):
    sources = ["hot"] * 60 + [None] * 20 + ["Z", "a", "a", "", "é", "😀", "￿"]
    cases = [
        (generate_text(n, 5 + n % 40), None, source) for n, source in enumerate(sources)
    ]
    cases += [(None, None, "wordless"), (generate_text(1, 3_000), None, "long")]
    cases += [(text, None, "odd") for text in EDGE_CASE_TEXTS]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    plan = plan_curriculum(documents(spark, rows), tiered_schedule())
    order = sorted(collect_tuples(plan.order.select("position", "doc_id", "size")))
    occurrences = Counter(doc_id for _, doc_id, _ in order)
    assert_near_targets(
        [
            (*row[1:], occurrences[row[0]] * row[2])
            for row in collect_tuples(plan.documents)
        ]
    )
    assert plan.documents.count() == len(rows)
    assert [row[0] for row in order] == [
        0,
        *(start + size for start, _, size in order[:-1]),
    ]

    docs = make_messy_documents(shuffling_spark, rows)
    with session_settings(shuffling_spark, NO_COALESCE_CONF):
        mixed_df = apply_training_order(docs, plan_curriculum(docs, tiered_schedule()))
        assert mixed_df.columns == docs.columns
        assert [row[:4] for row in collect_tuples(mixed_df)] == [
            rows[doc_id] for _, doc_id, _ in order
        ]


def test_cumulative_source_counts_track_schedule_integral(spark):
    schedules = {
        "rises": [0, 1, 2],
        "falls": [2, 1, 0],
        "flat": [1, 1, 1],
        "late": [0, 0, 4],
    }
    integrals = {
        "rises": lambda t: t * t,
        "falls": lambda t: 2 * t - t * t,
        "flat": lambda t: t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
    }
    names = list(schedules)
    docs = documents(spark, [(n, "a b c", None, names[n % 4]) for n in range(400)])
    schedule_map = create_map(
        *(lit(part) for entry in schedules.items() for part in entry)
    )
    plan = plan_curriculum(docs, schedule_map[col("source")], share=2)
    order = sorted(
        collect_tuples(plan.order.select("position", "progress", "doc_id", "epoch"))
    )
    counts = Counter()
    for _, progress, doc_id, epoch in order:
        assert epoch == counts[names[doc_id % 4]] // 100
        counts[names[doc_id % 4]] += 1
        assert all(
            abs(counts[name] - 200 * integrals[name](progress)) < 0.501
            for name in names
        )
    assert counts == dict.fromkeys(names, 200)


def test_source_without_schedule_raises(spark):
    schedule = when(col("source") == "known", lit([1, 1]))
    with pytest.raises(ValueError, match="needs a schedule"):
        plan_curriculum(documents(spark, [(1, "a", None, "new")]), schedule)
