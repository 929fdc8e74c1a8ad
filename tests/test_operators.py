"""Test the generic operators against brute-force reference implementations."""

import random
import statistics
import tracemalloc
from collections import Counter
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    session_settings,
    collect_tuples,
)
from tillroll.operators import cooccurrence, quantiles, similarity
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import cooccurrence_counts
from tillroll.operators.joins import join_dimension
from tillroll.operators.pagerank import pagerank
from tillroll.operators.ranking import keep_first
from tillroll.operators.similarity import similar_sets
from tillroll.session import create_small_dataframe


def skewed_facts(spark):
    """Return a fact table where a third of the rows share a key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(60_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    fact_df = skewed_facts(shuffling_spark)
    dim_df = shuffling_spark.range(2000).selectExpr(
        "nullif(id % 1000, 9) AS key", "id AS tag"
    )
    salted_df = join_dimension(fact_df, dim_df, "key", how, spread_by="id")
    assert "_salt" in get_executed_plan(salted_df)
    assert Counter(collect_tuples(salted_df)) == Counter(
        collect_tuples(fact_df.join(dim_df, "key", how))
    )


def test_join_distributes_hot_and_null_keys_across_partitions(shuffling_spark):
    dim_df = shuffling_spark.range(1000).toDF("key")
    with session_settings(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(
            skewed_facts(shuffling_spark), dim_df, "key", "left", spread_by="id"
        )
        partition_sizes = Counter(
            collect_tuples(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 60_000 / 5


def test_join_skips_salting_for_uniform_keys_and_shuffle_for_small_table(
    spark, shuffling_spark
):
    uniform_or_null_df = skewed_facts(shuffling_spark).filter("key IS DISTINCT FROM 7")
    unsalted_df = join_dimension(
        uniform_or_null_df, shuffling_spark.range(9).toDF("key"), "key", spread_by="id"
    )
    assert "_salt" not in get_executed_plan(unsalted_df)
    broadcast_join_df = join_dimension(
        skewed_facts(spark), spark.range(9).toDF("key"), "key", spread_by="id"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(broadcast_join_df)


def test_salted_join_rejects_mismatched_key_types(shuffling_spark):
    dim_df = shuffling_spark.range(9).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="same key types"):
        join_dimension(skewed_facts(shuffling_spark), dim_df, "key", spread_by="id")


def test_keep_first_preserves_whole_rows_and_treats_null_as_a_key(spark):
    rows = [(3, "a", "late"), (1, "a", None), (4, None, "y"), (2, None, "x")]
    df = create_small_dataframe(
        spark, rows, "line int, key string, value string"
    ).repartition(3)
    assert_rows_equal(keep_first(df, "key", "line"), [(1, "a", None), (2, None, "x")])


@pytest.mark.parametrize(
    "run", [quantiles.running_counts, quantiles.banded_running_counts]
)
def test_quantiles_are_exact(spark, run):
    rng = random.Random(1)

    def sample_value() -> float:
        return rng.choice([0.0, 2.0, rng.gauss(2, 0.01), rng.gauss(0, 1e6)])

    groups = {
        size: [sample_value() for _ in range(size)] for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        create_small_dataframe(spark, rows, "key int, value double")
        .groupBy("key", "value")
        .count()
    )
    result_df = (
        run(histogram_df, ["key"], "value")
        .groupBy("key")
        .agg(quantiles.median("value"), quantiles.percentile("value", 90))
    )
    expected = [
        (size, statistics.median(values), sorted(values)[(9 * size + 9) // 10 - 1])
        for size, values in groups.items()
    ]
    assert_rows_equal(result_df, expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    shuffled_chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *((node, node + 1) for node in range(64)),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)),
        (5000, 5000),
    ]
    components: dict[int, set] = {}
    for left, right in edges:
        if left != right:
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_small_dataframe(spark, [*edges, (None, 1)], "a int, b int")
    )
    assert_rows_equal(
        result_df, [(node, min(members)) for node, members in components.items()]
    )


def test_cooccurrence_counts_groups_of_every_size(spark):
    rng = random.Random(3)
    names = ["", "é", "😀", "ﬁ", *(f"n{number}" for number in range(60))]
    baskets = [
        names,
        *(rng.sample(names, rng.choice([1, 1, 2, 5, 20])) for _ in range(300)),
    ]
    rows = [
        (f"g{number}", name) for number, basket in enumerate(baskets) for name in basket
    ]
    df = create_small_dataframe(spark, rows, "basket string, name string")
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = cooccurrence_counts(df, "basket", "name", rows_per_shard=100)
    assert_rows_equal(result_df, [(*pair, count) for pair, count in expected.items()])


def test_cooccurrence_memory_does_not_grow_with_group_count():
    rng = random.Random(6)
    baskets = [rng.sample("abcdefghijkl", 5) for _ in range(10_000)]
    batch = pa.record_batch({"members": baskets})
    counts_per_batch = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    def measure_peak_bytes(num_batches: int) -> int:
        pair_counts = Counter()
        tracemalloc.start()
        for output_batch in cooccurrence._count_pairs(repeat(batch, num_batches)):
            for *pair, count in zip(*output_batch.to_pydict().values()):
                pair_counts[tuple(sorted(pair))] += count
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert pair_counts == {
            pair: num_batches * count for pair, count in counts_per_batch.items()
        }
        return peak

    small_input_peak = measure_peak_bytes(11)
    large_input_peak = measure_peak_bytes(41)
    assert large_input_peak < 1.2 * small_input_peak


def test_large_group_pairs_are_emitted_in_bounded_batches():
    group = pa.record_batch({"members": [[f"n{number}" for number in range(1000)]]})
    batch_sizes = [len(batch) for batch in cooccurrence._count_pairs(iter([group]))]
    assert sum(batch_sizes) == 1000 * 999 // 2
    assert max(batch_sizes) < cooccurrence.CELLS_PER_BATCH + 1000


@pytest.mark.parametrize("max_broadcast_nodes", [0, 100])
def test_pagerank_matches_power_iteration(spark, max_broadcast_nodes):
    rng = random.Random(4)
    num_nodes, iterations = 12, 7
    edges = [
        (*pair, rng.randint(1, 9))
        for pair in rng.sample([*combinations(range(9), 2)], 12)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for left, right, weight in edges:
        weights[left, right] = weights[right, left] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint, weight bigint")
    expected = zip(
        range(num_nodes), (weights > 0).sum(axis=1).tolist(), scores.tolist()
    )
    result_df = pagerank(
        spark.range(num_nodes),
        edges_df,
        iterations,
        max_broadcast_nodes=max_broadcast_nodes,
    )
    assert_rows_equal(result_df, expected)


def test_similarity_join_is_exact_at_threshold_for_sets_over_sort_limit(
    shuffling_spark,
):
    one_fifth = similarity.MAX_SORTED_TOKENS // 4
    full_size = 5 * one_fifth
    min_overlap = 4 * one_fifth
    # Only the first set uses the banded sort. The last set is one token short of matching it.
    token_ranges = [
        (1, 1, full_size),
        (2, 1, min_overlap),
        (3, one_fifth + 2, full_size),
    ]
    tokens_df = create_small_dataframe(
        shuffling_spark, token_ranges, "id int, low int, high int"
    ).selectExpr("id", "0 AS block", "explode(sequence(low, high)) AS token")
    assert_rows_equal(similar_sets(tokens_df, 0.8, 5), [(1, 2, min_overlap, 0.8)])


@pytest.mark.parametrize(
    ("threshold", "min_size", "max_sorted"),
    [(0.8, 5, 1000), (0.5, 2, 1000), (0.8, 5, 9)],
)
def test_similarity_join_finds_all_pairs(
    spark, monkeypatch, threshold, min_size, max_sorted
):
    monkeypatch.setattr(similarity, "MAX_SORTED_TOKENS", max_sorted)
    rng = random.Random(5)
    sets = []
    for size in [2, 4, 5, 5, 6, 8, 9, 10, 15, 16, 20, 32, 39, 40, 41, 45, 50, 51, 120]:
        base_tokens = ["everywhere", *map(str, rng.sample(range(200), size - 1))]
        for _ in range(16):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randint(0, size // 4 + 1)
            )
            extra_tokens = map(
                str, rng.sample(range(200), rng.choice([0, 0, 1, size // 8]))
            )
            sets.append((rng.choice([1, 1, 1, 2]), {*sampled_tokens, *extra_tokens}))
    rows = [
        (key, block, token)
        for key, (block, tokens) in enumerate(sets)
        for token in tokens
    ]
    expected = [
        (key_a, key_b, len(a & b), len(a & b) / len(a | b))
        for (key_a, (block_a, a)), (key_b, (block_b, b)) in combinations(
            enumerate(sets), 2
        )
        if block_a == block_b and min(len(a), len(b)) >= min_size
        if len(a & b) / len(a | b) >= threshold
    ]
    tokens_df = create_small_dataframe(spark, rows, "id int, block int, token string")
    assert len(expected) > 100
    assert_rows_equal(similar_sets(tokens_df, threshold, min_size), expected)
