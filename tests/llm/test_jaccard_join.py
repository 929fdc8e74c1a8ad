import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_reference_query,
    generate_text,
    assign_sparse_ids,
    make_messy_documents,
    words_of,
)
from tests.support import assert_rows_equal
from tillroll.llm import jaccard_join, signature_tree
from tillroll.llm.jaccard_join import cluster_similar_documents
from tillroll.llm.queries import near_duplicate_classes
from tillroll.llm.signature_tree import TokenSets, similar_sets


def meets_jaccard_threshold(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_clusters(
    texts: dict, shingle_words: int, threshold: Fraction
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text or ""))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    component_ids, degrees = {n: n for n in shingles}, dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        if meets_jaccard_threshold(shingles[a], shingles[b], threshold):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                n: low if current == high else current
                for n, current in component_ids.items()
            }
    return [(n, len(shingles[n]), component_ids[n], degrees[n]) for n in shingles]


def as_sets(sets: list[set[int]]) -> TokenSets:
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    return TokenSets(tokens, np.array([len(token_set) for token_set in sets]))


def find_similar_pairs(*args) -> list[tuple]:
    return sorted(
        pair for a, b in similar_sets(*args) for pair in zip(a.tolist(), b.tolist())
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_tree_traversal_matches_brute_force(monkeypatch, threshold):
    monkeypatch.setattr(signature_tree, "STEP_WORDS", 64)
    rng = random.Random(1)
    for vocab_size, n_left, n_right in [
        (5, 1, 1),
        (8, 70, 3),
        (12, 17, 65),
        (150, 30, 30),
    ]:
        left, right = (
            [
                set(rng.sample(range(vocab_size), rng.randint(1, vocab_size)))
                for _ in range(n)
            ]
            for n in (n_left, n_right)
        )
        cross_pairs = product(range(n_left), range(n_right))
        assert find_similar_pairs(as_sets(left), as_sets(right), threshold) == [
            (a, b)
            for a, b in cross_pairs
            if meets_jaccard_threshold(left[a], right[b], threshold)
        ]
        assert find_similar_pairs(as_sets(left), None, threshold) == [
            (a, b)
            for a, b in combinations(range(n_left), 2)
            if meets_jaccard_threshold(left[a], left[b], threshold)
        ]


def test_low_overlap_sets_are_pruned_above_leaf_level():
    sets = [{*range(20), *range(100 * n, 100 * n + 50)} for n in range(1, 200)]
    assert list(similar_sets(as_sets(sets), None, Fraction(4, 5))) == []


def test_clusters_match_brute_force_with_small_trees(shuffling_spark):
    rng = random.Random(1)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        return " ".join(words)

    chain_words = generate_text("chain", 300).split()
    long_text = generate_text("long", 30_000)
    numbered_words = [f"w{n}" for n in range(30)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["two words", "É", "é", long_text, replace_random_words(long_text, 100)],
        *[generate_text("copied", 40)] * 30,
        *(
            replace_random_words(generate_text("copied", 40), rng.randint(1, 2))
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(f"{generate_text('passage', 60)} {generate_text(n, n)}" for n in range(30)),
        # Sets of 20, 25 and 26 shingles: the similarity of the first two equals the threshold.
        *(" ".join(numbered_words[:size]) for size in (24, 29, 30)),
    ]
    rng.shuffle(texts)
    texts = assign_sparse_ids(texts)
    result_df = cluster_similar_documents(
        make_messy_documents(shuffling_spark, texts.items()), tree_tokens=2_000
    )
    assert_rows_equal(result_df, brute_force_clusters(texts, 5, Fraction(4, 5)))


def test_large_near_duplicate_cluster_avoids_comparing_all_tree_pairs(
    spark, monkeypatch
):
    base_words = words_of(generate_text("page", 60))
    suffix_words = [f"tail{n}" for n in range(20)]
    texts = [
        *(" ".join([*base_words, f"visitor{n}"]) for n in range(600)),
        # These connect to the large cluster only through individual members.
        *(
            " ".join([*base_words, "visitor7", *suffix_words[:size]])
            for size in (14, 20)
        ),
        *(
            " ".join([*base_words, f"visitor{n}", *suffix_words[6:]])
            for n in range(100, 110)
        ),
        # These share the cluster's prefix tokens, but narrowly fail to match it or each other.
        *(
            " ".join([*base_words, *(f"own{n}x{i}" for i in range(14))])
            for n in range(6)
        ),
        *(generate_text("apart", 50), generate_text("apart", 51), *EDGE_CASE_TEXTS),
    ]
    random.Random(1).shuffle(texts)
    texts, pair_counts = assign_sparse_ids(texts), []

    def traverse_spy(pairs, trees, threshold, traverse=jaccard_join._traverse):
        pair_counts.append(pairs.count())
        return traverse(pairs, trees, threshold)

    monkeypatch.setattr(jaccard_join, "_traverse", traverse_spy)
    result_df = cluster_similar_documents(
        make_messy_documents(spark, texts.items()), tree_tokens=2_560, count_links=False
    )
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force_clusters(texts, 5, Fraction(4, 5))]
    )
    # The large cluster spans 60 trees, so an all-pairs comparison would traverse 1,770 pairs.
    assert len(pair_counts) == 2 and sum(pair_counts) < 400


def test_sample_matches_reference_query(spark, sample_data):
    expected = run_reference_query("near_duplicate_classes", sample_data)
    assert_rows_equal(near_duplicate_classes(spark, sample_data), expected)
