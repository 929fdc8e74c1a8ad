"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Deduplicate identical shingle sets, keeping a count of each.
2. Apply prefix filtering: similar sets share several of their rarest tokens (their prefix). Group
   sets into trees by their most frequent prefix token, splitting large groups into several trees.
3. Prune pairs of trees that share enough prefix tokens by comparing their roots, which hold the OR
   of their sets' token bitmaps and the range of their sizes.
4. Traverse each remaining pair of trees, and each tree against itself, in a task. A task returns
   link counts and a spanning forest rather than the matching pairs.

Counting all links within a group of near-duplicates is quadratic. When only the clusters are needed,
such a group is first connected through a few pairs of its trees, and the other pairs are skipped.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.arrays import lengths_to_offsets, segment_ids, run_start_mask
from tillroll.llm.batches import (
    WorkerCache,
    get_bytes_and_offsets,
    build_list_array,
    map_arrow_batches,
    map_text_batches,
    split_batch,
)
from tillroll.llm.corpus import hint_shuffle_join, select_texts, deduplicate_by_doc_id
from tillroll.llm.shingles import RarityOrder, common_shingles, shingle_sets
from tillroll.llm.signature_tree import TokenSets, similar_sets
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

TREE_TOKENS = 1 << 18
# Smaller sets count as this many tokens, which also bounds the number of sets in a tree.
MIN_SET_WEIGHT = 256
ROOT_BITS = 4096
# Prefixes are extended by one token per this many tokens of required overlap. Longer prefixes
# produce more postings, but filter out more documents that only share a passage.
PREFIX_OVERLAP_RATE = 12
# Above this many trees per group, a first pass to prune redundant tree pairs is worth its cost.
LARGE_GROUP_THRESHOLD = 32

_LEAF_SCHEMA = "size long, set_id long, copies long, tokens binary"


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tree_tokens: int = TREE_TOKENS,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, returning ``(doc_id, n_shingles, component_id, n_links)`` for each.

    Two documents are linked if their ``shingle_sets`` have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the lowest id in the connected component, and ``n_links`` is
    the number of directly linked documents, including exact duplicates. A text that is null or has
    no words has no links. ``tree_tokens`` controls task size and does not affect the result. With
    ``count_links=False`` the clusters are the same, but ``n_links`` is omitted.

    Rows are deduplicated with ``deduplicate_by_doc_id``. Extra columns are ignored, and an empty
    input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts(deduplicate_by_doc_id(docs))
    with Intermediates() as scratch:
        summaries = scratch.table(_summarize_shingle_sets(texts, shingle_words, least))
        sets = scratch.table(
            summaries.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                first("witnesses").alias("witnesses"),
                first("prefix").alias("prefix"),
            )
        )
        assigned_sets = scratch.table(
            _partition_candidate_sets(sets, tree_tokens, scratch)
        )
        trees = scratch.table(_build_trees(assigned_sets, texts, shingle_words))
        with Intermediates() as search_scratch:
            if count_links or assigned_sets.dropna(subset="neighbour").isEmpty():
                pairs = search_scratch.table(
                    _find_candidate_tree_pairs(
                        _join_on_prefix_tokens(assigned_sets), trees, least
                    )
                )
                links = scratch.table(_traverse(pairs, trees, least))
            else:
                links = scratch.table(
                    _find_spanning_edges(
                        assigned_sets, trees, tree_tokens, least, search_scratch
                    )
                )
        scratch.release(assigned_sets, trees)

        components = connected_components(links.select("set_id", "lowest"))
        degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("others"))
        linked_sets = components.toDF("set_id", "component").join(degrees, "set_id")
        clusters = scratch.table(
            sets.join(linked_sets, "set_id", "left").select(
                "digest",
                coalesce("component", "set_id").alias("component_id"),
                (col("copies") - 1 + coalesce("others", lit(0))).alias("n_links"),
            )
        )
        clustered_docs = materialize(
            join_dimension(
                summaries.drop("prefix"), clusters, "digest", "left", spread_by="doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )
    return clustered_docs if count_links else clustered_docs.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_similar_documents`` cluster, with all columns."""
    clusters = cluster_similar_documents(
        docs, shingle_words, threshold, count_links=False
    )
    representatives = clusters.filter("doc_id = component_id")
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        hint_shuffle_join(representatives),
        docs["doc_id"] == representatives["doc_id"],
        "left_semi",
    )


def _summarize_shingle_sets(texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Compute the size, 128-bit digest and prefix of each document's shingle set.

    At most ``size - min_overlap`` of a set's tokens are missing from a similar set, so the first
    ``witnesses`` tokens that the two share (the minimum prefix overlap) are in both prefixes.
    """
    rarity_order = WorkerCache(
        texts.sparkSession, RarityOrder, *common_shingles(texts, width)
    )

    def summarize_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = -(-sizes * least.numerator // least.denominator)
        min_prefix_overlap = min_overlap // PREFIX_OVERLAP_RATE + 1
        prefixes = [
            shingles[:n]
            for shingles, n in zip(
                rarity_order.get().sort(sets), sizes - min_overlap + min_prefix_overlap
            )
        ]
        return [
            batch["doc_id"],
            sizes,
            min_prefix_overlap,
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            build_list_array(
                np.concatenate(prefixes).view(np.int64),
                lengths_to_offsets([*map(len, prefixes)]),
            ),
        ]

    schema = "doc_id long, n_shingles long, witnesses long, digest binary, prefix array<long>"
    return map_text_batches(texts, summarize_batch, schema)


def _partition_candidate_sets(
    sets: DataFrame, tree_tokens: int, scratch: Intermediates
) -> DataFrame:
    """Return the sets that share enough prefix tokens, with those tokens and an assigned ``tree``."""
    postings = sets.select("set_id", explode("prefix").alias("token"))
    shared_tokens = scratch.table(postings.groupBy("token").count().filter("count > 1"))
    grouped = (
        join_dimension(postings, shared_tokens, "token", spread_by="set_id")
        .groupBy("set_id")
        .agg(
            F.max(struct("count", "token")).token.alias("grove"),
            collect_list("token").alias("shared"),
        )
    )
    candidates = scratch.table(
        grouped.join(sets.drop("digest", "prefix"), "set_id").filter(
            "size(shared) >= witnesses"
        )
    )
    return _assign_trees(candidates, tree_tokens, scratch)


def _assign_trees(
    sets: DataFrame, tree_tokens: int, scratch: Intermediates
) -> DataFrame:
    """Hash-partition each group (``grove``) into trees, adding ``tree`` and ``neighbour`` columns.

    ``neighbour`` is set only in large groups. It is the tree's binary heap parent, to bound fan-in.
    """
    oversized_groups = scratch.table(_find_oversized_groups(sets, "grove", tree_tokens))
    bucket = pmod(xxhash64("set_id"), coalesce("n_trees", lit(1)))
    parent = when(
        col("n_trees") > LARGE_GROUP_THRESHOLD, xxhash64("grove", shiftright(bucket, 1))
    )
    return (
        join_dimension(sets, oversized_groups, "grove", "left", spread_by="set_id")
        .withColumns({"tree": xxhash64("grove", bucket), "neighbour": parent})
        .drop("n_trees")
    )


def _find_oversized_groups(sets: DataFrame, key: str, tree_tokens: int) -> DataFrame:
    weight = F.sum(greatest("n_shingles", lit(MIN_SET_WEIGHT)))
    return (
        sets.groupBy(key)
        .agg(ceil(weight / tree_tokens).alias("n_trees"))
        .filter("n_trees > 1")
    )


def _find_spanning_edges(
    assigned_sets: DataFrame,
    trees: DataFrame,
    tree_tokens: int,
    least: Fraction,
    scratch: Intermediates,
) -> DataFrame:
    """Find enough links to produce the same connected components as the full similarity graph.

    Trees in large groups are first compared only with their neighbours. Each resulting component
    larger than a tree gets a component key (``stand``) and its own trees. Links within a component
    are redundant, so only trees with different keys are paired next. Other trees use their id as key.
    """
    large_group_sets = assigned_sets.dropna(subset="neighbour")
    neighbours = scratch.table(large_group_sets.select("tree", "neighbour").distinct())
    trees_to_rebuild, unchanged_trees = (
        join_dimension(trees, neighbours, "tree", how, spread_by="tree")
        for how in ("left_semi", "left_anti")
    )
    initial_pairs = neighbours.filter("tree != neighbour").toDF("light", "heavy")
    initial_links = scratch.table(_traverse(initial_pairs, trees_to_rebuild, least))

    reassigned_sets = scratch.table(
        _regroup_large_components(large_group_sets, initial_links, tree_tokens, scratch)
    )
    assignments = hint_shuffle_join(reassigned_sets.select("set_id", "tree"))
    rebuilt_trees = scratch.table(
        _assemble_trees(
            assignments.join(trees_to_rebuild.select(inline("leaves")), "set_id")
        )
    )
    all_trees = unchanged_trees.unionByName(rebuilt_trees)
    sets = assigned_sets.filter(isnull("neighbour")).unionByName(
        reassigned_sets, allowMissingColumns=True
    )
    token_matches = _join_across_components(
        sets.withColumn("stand", coalesce("stand", "tree"))
    )
    pairs = scratch.table(_find_candidate_tree_pairs(token_matches, all_trees, least))
    return initial_links.union(_traverse(pairs, all_trees, least))


def _regroup_large_components(
    sets: DataFrame, links: DataFrame, tree_tokens: int, scratch: Intermediates
) -> DataFrame:
    """Move each large component to its own group, keyed by ``stand``, then reassign all trees."""
    components = connected_components(links.select("set_id", "lowest")).toDF(
        "set_id", "component"
    )
    labelled_sets = scratch.table(sets.join(components, "set_id", "left"))
    large_components = scratch.table(
        _find_oversized_groups(labelled_sets, "component", tree_tokens)
    )
    regrouped_sets = (
        join_dimension(
            labelled_sets, large_components, "component", "left", spread_by="set_id"
        )
        .withColumn("stand", when(isnotnull("n_trees"), xxhash64("component")))
        .withColumn("grove", coalesce("stand", "grove"))
        .drop("component", "n_trees")
    )
    return _assign_trees(scratch.table(regrouped_sets), tree_tokens, scratch)


def _build_trees(assigned_sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Build ``(tree, root, leaves)`` rows. Sets are recomputed from the texts, which are smaller."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], width)
        sizes = [len(shingles) for shingles in sets]
        tokens = [shingles.tobytes() for shingles in sets]
        return [batch["tree"], sizes, batch["set_id"], batch["copies"], tokens]

    assignments = hint_shuffle_join(assigned_sets.select("set_id", "copies", "tree"))
    assigned_texts = assignments.join(texts.toDF("set_id", "text"), "set_id")
    return _assemble_trees(
        map_text_batches(assigned_texts, shingle_batch, f"tree long, {_LEAF_SCHEMA}")
    )


def _assemble_trees(leaves: DataFrame) -> DataFrame:
    """Collect each tree's leaves, sorted by size, and compute its root signature."""

    def add_root_bitmaps(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in split_batch(batch, batch["weight"].to_numpy(), TREE_TOKENS):
            yield [*chunk.columns, *_build_root_bitmaps(chunk["leaves"])]

    trees = (
        leaves.groupBy("tree")
        .agg(
            F.sum("size").alias("weight"),
            sort_array(collect_list(struct("size", "set_id", "copies", "tokens"))),
        )
        .toDF("tree", "weight", "leaves")
    )
    schema = f"tree long, weight long, leaves array<struct<{_LEAF_SCHEMA}>>, bits array<long>, slack long"
    min_size = array_min("leaves.size")
    max_size = array_max("leaves.size")
    root = struct(
        "weight", min_size.alias("smallest"), max_size.alias("largest"), "bits", "slack"
    )
    return map_arrow_batches(trees, add_root_bitmaps, schema).select(
        "tree", root.alias("root"), "leaves"
    )


def _build_root_bitmaps(leaves: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
    """Return each tree's ``ROOT_BITS``-bit bitmap and the most tokens any set loses to collisions."""
    n_leaves = leaves.value_lengths().to_numpy()
    sets = _leaves_to_sets(leaves.flatten())
    bit_positions = (sets.tokens % np.uint64(ROOT_BITS)).view(np.int64)
    leaf_bit_keys = np.sort(segment_ids(sets.sizes) * ROOT_BITS + bit_positions)
    leaf, bit = np.divmod(leaf_bit_keys[run_start_mask(leaf_bit_keys)], ROOT_BITS)
    bits = np.zeros((len(leaves), ROOT_BITS), bool)
    bits[segment_ids(n_leaves)[leaf], bit] = True
    words = np.packbits(bits).view(np.int64)
    max_collisions = np.maximum.reduceat(
        sets.sizes - np.bincount(leaf), lengths_to_offsets(n_leaves)[:-1]
    )
    return (
        build_list_array(words, np.arange(len(leaves) + 1) * (ROOT_BITS // 64)),
        max_collisions,
    )


def _get_prefix_tokens(assigned_sets: DataFrame, *keys: str) -> DataFrame:
    """Return the lowest required prefix overlap, grouped by ``keys`` and shared prefix token."""
    postings = assigned_sets.withColumn("token", explode("shared"))
    return postings.groupBy(*keys, "token").agg(F.min("witnesses"))


def _join_on_prefix_tokens(assigned_sets: DataFrame) -> DataFrame:
    """Return one row for each prefix token that two trees, ``a`` and ``b``, have in common."""
    tokens = _get_prefix_tokens(assigned_sets, "tree")
    return (
        tokens.toDF("a", "token", "for_a")
        .join(tokens.toDF("b", "token", "for_b"), "token")
        .filter("a < b")
    )


def _join_across_components(assigned_sets: DataFrame) -> DataFrame:
    """Like ``_join_on_prefix_tokens``, but without generating pairs within a component (``stand``)."""
    tokens = _get_prefix_tokens(assigned_sets, "stand", "tree")
    return (
        tokens.toDF("own", "a", "token", "for_a")
        .join(tokens.select("token", "stand").distinct(), "token")
        .filter("own < stand")
        .join(tokens.toDF("stand", "b", "token", "for_b"), ["token", "stand"])
    )


def _find_candidate_tree_pairs(
    token_matches: DataFrame, trees: DataFrame, least: Fraction
) -> DataFrame:
    """Return the ``(light, heavy)`` tree pairs that pass the prefix and root bitmap filters."""
    roots = trees.select("tree", "root")
    pairs = (
        token_matches.groupBy("a", "b")
        .agg((count("*") >= F.min(greatest("for_a", "for_b"))).alias("enough"))
        .filter("enough")
        .join(roots.toDF("a", "ours"), "a")
        .join(roots.toDF("b", "theirs"), "b")
        .filter(_passes_bitmap_filter(col("ours"), col("theirs"), least))
    )
    a_is_smaller = col("ours.weight") <= col("theirs.weight")
    return pairs.select(
        when(a_is_smaller, col("a")).otherwise(col("b")).alias("light"),
        when(a_is_smaller, col("b")).otherwise(col("a")).alias("heavy"),
    )


def _passes_bitmap_filter(left: Column, right: Column, least: Fraction) -> Column:
    """Check whether two roots can match. Set overlap is at most their shared bits plus collisions."""
    bit_counts = zip_with(
        left.bits, right.bits, lambda a, b: bit_count(a.bitwiseAND(b))
    )
    bitmap_bound = aggregate(
        bit_counts, F.least(left.slack, right.slack), lambda acc, n: acc + n
    )
    max_overlap = F.least(bitmap_bound, left.largest, right.largest)
    scaled_min_overlap = least.numerator * (left.smallest + right.smallest)
    return (least.numerator + least.denominator) * max_overlap >= scaled_min_overlap


def _traverse(pairs: DataFrame, trees: DataFrame, least: Fraction) -> DataFrame:
    """Return ``(set_id, lowest, n_links)`` for the linked sets in each tree pair and each tree."""

    def traverse_batch(batch: pa.RecordBatch) -> Iterator[list]:
        tree_pairs = zip(batch["ours"], batch["theirs"])
        results = [
            _compute_local_components(left.values, right.values, least)
            for left, right in tree_pairs
        ]
        if results:
            yield [np.concatenate(column) for column in zip(*results)]

    leaves = trees.select("tree", "leaves")
    # Join the smaller tree first, so that only it is shuffled once per pair.
    cross_pairs = pairs.join(leaves.toDF("light", "ours"), "light").join(
        leaves.toDF("heavy", "theirs"), "heavy"
    )
    self_pairs = leaves.filter(size("leaves") > 1).select(col("leaves").alias("ours"))
    comparisons = cross_pairs.select("ours", "theirs").unionByName(
        self_pairs, allowMissingColumns=True
    )
    return map_arrow_batches(
        comparisons, traverse_batch, "set_id long, lowest long, n_links long"
    )


def _leaves_to_sets(leaves: pa.StructArray) -> TokenSets:
    tokens = get_bytes_and_offsets(leaves.field("tokens"))[0].view(np.uint64)
    return TokenSets(tokens, leaves.field("size").to_numpy())


def _compute_local_components(
    left: pa.StructArray, right: pa.StructArray | None, least: Fraction
) -> tuple:
    sides = [left] if right is None else [left, right]
    ids = np.concatenate([side.field("set_id").to_numpy() for side in sides])
    copies = np.concatenate([side.field("copies").to_numpy() for side in sides])
    n_links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for a, b in similar_sets(
        _leaves_to_sets(left), None if right is None else _leaves_to_sets(right), least
    ):
        b = b + len(ids) - len(sides[-1])
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        _union_components(labels, a, b)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    linked = np.flatnonzero(n_links)
    return ids[linked], min_ids[labels[linked]], n_links[linked]


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the labels of each link's endpoints in place, using union-find with path compression."""
    while len(unmerged := np.flatnonzero(labels[a] != labels[b])):
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed
