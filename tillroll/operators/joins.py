"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.sizing import fits_broadcast, inputs_fit_broadcast
from tillroll.session import get_shuffle_partitions

# A key is hot if it would fill this fraction of a shuffle partition, so there are at most twice as
# many hot keys as partitions. Each is salted into buckets of at most an eighth of a partition.
HOT_KEY_PARTITION_FRACTION = 0.5
PIECES_PER_PARTITION = 8
MIN_SALTS = 32

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5

# Per-session cache of each sampled table's hot keys. Stale entries only affect performance.
_HOT_KEY_CACHE: WeakKeyDictionary[SparkSession, dict[tuple, dict[int, list[int]]]] = (
    WeakKeyDictionary()
)
MAX_CACHED_SAMPLES = 256


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    broadcast_up_to: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose join keys may be heavily skewed, to ``dimension``.

    The dimension is broadcast if it fits the session's threshold, or ``broadcast_up_to`` bytes.
    Otherwise a job samples ``facts`` for hot keys; those are salted, and all others are shuffled
    as usual. Adaptive query execution is not enough: it cannot split a join whose other side is
    an aggregate on the same key. A table is sampled once per session and key. If ``facts`` is
    itself a join, pass the key's source table as ``keys_from`` to sample without running that join.

    ``spread_by`` is a column of ``facts`` that varies within a key. It is hashed to produce a
    deterministic salt, so a retried task sends each row to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension, broadcast_up_to):
        return facts.join(broadcast(dimension), keys, how)
    if facts.isStreaming:
        # A stream cannot be sampled in advance, so treat every key as potentially hot.
        return _salted_join(facts, dimension, keys, how, spread_by, lit(MIN_SALTS))

    source = facts if keys_from is None else keys_from
    # Rows with null keys are shuffled only by join types that preserve unmatched rows.
    shuffled = source if how in ("left", "left_anti") else source.dropna(subset=keys)
    hot_keys = (
        {}
        if inputs_fit_broadcast(source)
        else _hot_keys(shuffled.select(xxhash64(*keys).alias("key")))
    )
    if not hot_keys:
        return facts.join(dimension, keys, how)
    salt_counts = [
        when(xxhash64(*keys).isin(hashes), n) for n, hashes in hot_keys.items()
    ]
    return _salted_join(
        facts, dimension, keys, how, spread_by, coalesce(*salt_counts, lit(1))
    )


def join_on_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two aggregates on their grouping keys using null-safe equality."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_group", how)
        .select("_group.*", "*")
        .drop("_group")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _hot_keys(hashes: DataFrame) -> dict[int, list[int]]:
    """Return hot key hashes, grouped by the number of salts they need.

    Hot keys are estimated from a sample, which affects partitioning but never the join result.
    """
    num_partitions = get_shuffle_partitions(hashes.sparkSession)
    cache = _HOT_KEY_CACHE.setdefault(hashes.sparkSession, {})
    cache_key = hashes.semanticHash(), num_partitions
    if (hot_keys := cache.get(cache_key)) is not None:
        return hot_keys
    counts = hashes.sample(SAMPLE_FRACTION, seed=0).groupBy("key").count()
    partition_fraction = (
        col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
    )
    num_salts = F.pow(2, ceil(log2(col("fill") * PIECES_PER_PARTITION))).cast("int")
    hot_keys = dict(
        counts.withColumn("fill", partition_fraction)
        .filter(
            (col("fill") >= HOT_KEY_PARTITION_FRACTION)
            & (col("count") >= MIN_SAMPLED_ROWS)
        )
        .groupBy(greatest(num_salts, lit(MIN_SALTS)))
        .agg(collect_list("key"))
        .collect()
    )
    if len(cache) >= MAX_CACHED_SAMPLES:
        cache.clear()
    cache[cache_key] = hot_keys
    return hot_keys


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
    num_salts: Column,
) -> DataFrame:
    if facts.select(keys).dtypes != dimension.select(keys).dtypes:
        raise TypeError(
            "Hot keys are known by their hash, so both sides need the same key types"
        )
    salted = facts.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
