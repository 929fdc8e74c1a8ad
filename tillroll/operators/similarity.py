"""An exact Jaccard similarity join that only compares sets sharing a signature.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008) with multi-token signatures. When tokens are sorted by ascending frequency, two sets that
share at least ``overlap`` tokens have their first ``width`` shared tokens among the first
``size - overlap + width`` of each. Their prefixes therefore share a ``width``-subset, and
frequent tokens, which sort last, do not generate candidate pairs from unrelated sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.fingerprints import multiset_fingerprint
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

# Most sets are small and need multi-token signatures for selectivity. Sets that allow more than
# MAX_WIDE_SLACK unmatched tokens would generate too many, so they use single-token signatures.
WIDE_SIGNATURE = 3
MAX_WIDE_SLACK = 8

# Tokens are ordered by band: a frequency class subdivided by hash. Sets too large to sort in a
# single task are sorted per band.
CLASSES_PER_DOUBLING = 4
BANDS_PER_CLASS = 4096
MAX_SORTED_TOKENS = 1 << 16

# Tolerance that keeps floating-point error from pushing a size across an integer boundary.
EPSILON = 1e-9


def similar_sets(tokens: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all pairs of sets in the same block whose Jaccard similarity is at least ``threshold``.

    ``tokens`` has distinct rows ``(id, block, token)``; sets below ``min_size`` are ignored.
    Returns ``(id_a, id_b, shared, similarity)`` with ``id_a < id_b``. Identical sets are
    deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    width = max(1, min(WIDE_SIGNATURE, int(threshold * min_size)))
    with Intermediates() as scratch:
        tokens = scratch.table(tokens)
        fingerprints = materialize(
            tokens.groupBy("id")
            .agg(
                multiset_fingerprint(["block", "token"]).alias("set"),
                count("*").alias("size"),
            )
            .filter(col("size") >= min_size)
        )
        sets = fingerprints.groupBy("set", "size").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
        ordered = scratch.table(
            _order_tokens_by_frequency(tokens, sets.drop("copies"), scratch)
        )
        candidates = scratch.table(_candidate_pairs(ordered, threshold, width, scratch))
        exact_matches = sets.filter(col("copies") > 1).select(
            col("set").alias("set_a"),
            col("set").alias("set_b"),
            col("size").alias("shared"),
            lit(1.0).alias("similarity"),
        )
        pairs = materialize(
            _verify_candidates(candidates, ordered, threshold).unionByName(
                exact_matches
            )
        )
    return _expand_to_id_pairs(pairs, fingerprints)


def _order_tokens_by_frequency(
    tokens: DataFrame, sets: DataFrame, scratch: Intermediates
) -> DataFrame:
    """Return each distinct set's tokens with their position (``place``) in frequency order.

    Large sets are numbered per band, so only their band sizes are collected in a single task.
    """
    frequency_class = floor(log2(count("*")) * CLASSES_PER_DOUBLING)
    band = frequency_class * BANDS_PER_CLASS + pmod(
        xxhash64("token"), lit(BANDS_PER_CLASS)
    )
    bands = scratch.table(tokens.groupBy("token").agg(band.alias("band")))
    banded = join_dimension(tokens, bands, "token", spread_by="id")

    def join_tokens(selected_sets: DataFrame) -> DataFrame:
        return join_dimension(
            banded, selected_sets, "id", spread_by="token", keys_from=tokens
        )

    is_large = col("size") > MAX_SORTED_TOKENS
    band_sizes = (
        join_tokens(scratch.table(sets.filter(is_large))).groupBy("id", "band").count()
    )
    offset = F.sum("count").over(Window.partitionBy("id").orderBy("band")) - col(
        "count"
    )
    offsets = scratch.table(
        band_sizes.select("id", col("band").alias("part"), offset.alias("before"))
    )

    set_tokens = join_tokens(sets).withColumn(
        "part", when(is_large, col("band")).otherwise(0)
    )
    row_num = row_number().over(
        Window.partitionBy("id", "part").orderBy("band", "token")
    )
    return set_tokens.join(offsets, ["id", "part"], "left").select(
        "set",
        "block",
        "size",
        "token",
        (coalesce("before", lit(0)) + row_num).alias("place"),
    )


def _candidate_pairs(
    ordered: DataFrame, threshold: float, width: int, scratch: Intermediates
) -> DataFrame:
    """Generate pairs of distinct sets that may meet the threshold. ``set_a`` is the smaller set."""
    size = col("size")
    max_wide_size = MAX_WIDE_SLACK / max(1 - threshold, EPSILON)

    def build_signatures(
        side: str, overlap_ratio: float, use_wide: Column
    ) -> DataFrame:
        signatures = _wide_signatures(
            ordered.filter(use_wide), overlap_ratio, width
        ).unionByName(
            _token_signatures(ordered.filter(size > max_wide_size), overlap_ratio)
        )
        return scratch.table(
            signatures.toDF("signature", f"set_{side}", f"size_{side}")
        )

    # The smaller set determines which signature type a pair joins on. It must also share a higher
    # fraction of its tokens than the larger set, so its prefix is shorter.
    smaller = build_signatures(
        "a", 2 * threshold / (1 + threshold), size <= max_wide_size
    )
    larger = build_signatures(
        "b", threshold, size * threshold <= max_wide_size + EPSILON
    )
    return (
        join_dimension(larger, smaller, "signature", spread_by="set_b")
        .filter(struct("size_a", "set_a") < struct("size_b", "set_b"))
        .filter(col("size_a") + EPSILON >= col("size_b") * threshold)
        .drop("signature")
        .distinct()
    )


def _prefixes(ordered: DataFrame, overlap_ratio: float, width: int) -> DataFrame:
    overlap = ceil(col("size") * overlap_ratio - EPSILON)
    return ordered.filter(col("place") <= col("size") - overlap + width)


def _token_signatures(ordered: DataFrame, overlap_ratio: float) -> DataFrame:
    signature = xxhash64("block", "token").alias("signature")
    return _prefixes(ordered, overlap_ratio, 1).select(signature, "set", "size")


def _wide_signatures(ordered: DataFrame, overlap_ratio: float, width: int) -> DataFrame:
    """Hash every ``width``-subset of each prefix. ``MAX_WIDE_SLACK`` keeps prefixes short."""
    subsets = (
        _prefixes(ordered, overlap_ratio, width)
        .groupBy(xxhash64("block").alias("signature"), "set", "size")
        .agg(sort_array(collect_list(xxhash64("token"))).alias("rest"))
    )
    for _ in range(width):
        subsets = subsets.select(
            "*", posexplode("rest").alias("index", "chosen")
        ).select(
            xxhash64("signature", "chosen").alias("signature"),
            "set",
            "size",
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
    return subsets.drop("rest")


def _verify_candidates(
    candidates: DataFrame, ordered: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs that meet the threshold, counting overlap with a join to avoid collecting sets."""
    tokens = ordered.select("set", "token")
    tokens_a = join_dimension(
        candidates, tokens.toDF("set_a", "token"), "set_a", spread_by="set_b"
    )
    shared_tokens = tokens_a.join(
        tokens.toDF("set_b", "token"), ["set_b", "token"], "left_semi"
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        shared_tokens.groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .select(
            "set_a", "set_b", "shared", (col("shared") / union_size).alias("similarity")
        )
        .filter(col("similarity") >= threshold)
    )


def _expand_to_id_pairs(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Expand matching pairs of deduplicated sets into pairs of their original IDs."""
    ids = fingerprints.select("set", "id")
    with_a = join_dimension(ids.toDF("set_a", "a"), pairs, "set_a", spread_by="a")
    with_both = join_dimension(with_a, ids.toDF("set_b", "b"), "set_b", spread_by="a")
    return with_both.filter(
        (col("set_a") != col("set_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "shared",
        "similarity",
    )
