"""A multiclass classifier stored as a table of weights and applied with a join.

An example is a set of features, such as words, held in the ``clue`` column. Each feature scores
the labels it co-occurred with by their one-vs-rest odds, and the highest-scoring label overall
is predicted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from tillroll.operators.joins import join_dimension
from tillroll.session import get_shuffle_partitions

# Added to every example. Selects the most common label when no other feature matches.
FALLBACK_FEATURE = ""

# Pseudocount added to the denominator of the odds to down-weight rare features.
SMOOTHING = 1.0


def fit_and_save(train_df: DataFrame, path: str) -> None:
    """Fit and save a model from ``(label, clue)`` rows, one per example and distinct feature."""
    # Each window partition has at most one row per label.
    negative_count = (
        F.sum("count").over(Window.partitionBy("clue")) - col("count") + SMOOTHING
    )
    counts = train_df.groupBy("clue", "label").count()
    counts.select(
        "clue", "label", (col("count") / negative_count).alias("weight")
    ).write.parquet(path)


def predict(features_df: DataFrame, key: str, path: str) -> DataFrame:
    """Return ``(key, label)`` for ``(key, clue)`` rows, choosing the highest total weight."""
    model = features_df.sparkSession.read.schema(
        "clue string, label string, weight double"
    ).parquet(path)
    best_label = min_by(
        "label", when(isnotnull("label"), struct(-col("weight"), "label"))
    )
    is_fallback = col("clue") == FALLBACK_FEATURE
    fallback_label = model.filter(is_fallback).select(best_label).scalar()
    # Repartition by key before the join so that weights are summed locally within each partition.
    partitioned = features_df.repartition(
        get_shuffle_partitions(features_df.sparkSession), key
    )
    return (
        join_dimension(
            partitioned,
            model.filter(~is_fallback),
            "clue",
            "left",
            spread_by=key,
            keys_from=features_df,
        )
        .groupBy(key, "label")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy(key)
        .agg(best_label.alias("label"))
        .withColumn("label", coalesce("label", fallback_label))
    )


def explode_features(features: Column) -> Column:
    """Explode an array's distinct non-null features, plus the fallback, into a ``clue`` column."""
    with_fallback = array_append(array_compact(features), FALLBACK_FEATURE)
    return explode(array_distinct(with_fallback)).alias("clue")


def word_stems(text: Column | str) -> Column:
    """Split uppercase text into words with vowels removed, matching receipt abbreviations."""
    consonants = regexp_replace(text, "[AEIOU]", "")
    return regexp_extract_all(consonants, lit(r"[\p{L}\p{N}]+"), 0)
