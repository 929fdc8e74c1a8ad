"""Deduplication by key, top-k selection and ranking."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    rank,
    struct,
)


def keep_first(
    df: DataFrame, key: str | Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key, including null keys.

    Uses an aggregate rather than a window: partial aggregation deduplicates within each task
    before the shuffle, so heavily duplicated keys do not cause skew.
    """
    return _deduplicate_by_key(df, key, min_by, order_by)


def keep_last(
    df: DataFrame, key: str | Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the highest ``order_by`` value for each key, including null keys."""
    return _deduplicate_by_key(df, key, max_by, order_by)


def top_k(df: DataFrame, k: int, measure: Column | str, tie_breaker: str) -> DataFrame:
    """Return the top ``k`` rows by measure. Ties go to the lower ``tie_breaker``, nulls first."""
    return df.orderBy(desc_nulls_last(measure), asc_nulls_first(tie_breaker)).limit(k)


def rank_within(group_cols: Sequence[str], measure: str) -> Column:
    """Rank rows within each group by descending measure. Ties share a rank and leave gaps."""
    return rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure)))


def _deduplicate_by_key(
    df: DataFrame, key: str | Sequence[str], agg_fn: Callable, order_by: Column | str
) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    non_key_cols = struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(keys).agg(agg_fn(non_key_cols, order_by).alias("_rest"))
    return deduplicated.select(*keys, "_rest.*").select(df.columns)
