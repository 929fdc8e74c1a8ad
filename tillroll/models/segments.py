"""User segmentation by purchase category mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
)

from tillroll.models import evaluation
from tillroll.operators.joins import join_dimension
from tillroll.reports.purchases import join_catalog, join_receipts
from tillroll.session import run_in_parallel
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

NUM_SEGMENTS = 6
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def segment_users(
    tables: Tables, folder: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return ``(user_id, matched_rows, top_category, segment)`` from k-means on category shares.

    Saves the model and each segment's size and mean category shares to ``folder``.
    """
    counts = materialize(_matches_per_category(tables))
    users = materialize(_user_category_shares(counts)).withColumn(
        "features", array_to_vector("shares")
    )
    if users.isEmpty():
        predictions = users.withColumn("segment", lit(0))
    else:
        models = run_in_parallel(
            users.sparkSession,
            lambda seed: KMeans(k=segments, seed=seed, predictionCol="segment").fit(
                users
            ),
            range(NUM_INITIALIZATIONS),
        )
        model = min(models.values(), key=lambda m: round(m.summary.trainingCost, 6))
        model.save(f"{folder}/model")
        metrics = {"squared_distance": model.summary.trainingCost}
        evaluation.record_metrics(users.sparkSession, folder, metrics)
        predictions = model.transform(users)

    assignments = materialize(
        predictions.select("user_id", "matched_rows", "top_category", "segment")
    )
    _segment_profiles(assignments, counts).write.parquet(f"{folder}/profiles")
    return assignments


def _matches_per_category(tables: Tables) -> DataFrame:
    catalog = (
        tables.brands.dropna(subset="category").groupBy("barcode", "category").count()
    )
    receipts = tables.receipts.select("receipt_id", "user_id").dropna()
    return (
        join_catalog(
            join_receipts(tables.items, receipts), catalog, keys_from=tables.items
        )
        .groupBy("user_id", "category")
        .agg(F.sum("count").alias("matches"))
    )


def _user_category_shares(counts: DataFrame) -> DataFrame:
    """Return one row per user with an array of category shares, ordered by category."""
    position = row_number().over(Window.orderBy("category"))
    categories = materialize(
        counts.select("category").distinct().withColumn("place", position)
    )
    users = (
        join_dimension(counts, categories, "category", spread_by="user_id")
        .groupBy("user_id")
        .agg(
            F.sum("matches").alias("matched_rows"),
            min_by("category", struct(-col("matches"), "category")).alias(
                "top_category"
            ),
            map_from_entries(collect_list(struct("place", "matches"))).alias("matches"),
        )
    )
    shares = transform(
        sequence(lit(1), lit(categories.count())),
        lambda index: coalesce(col("matches")[index], lit(0)) / col("matched_rows"),
    )
    # k-means samples its initial centroids by row position, so sort for reproducible results.
    return (
        users.withColumn("shares", shares)
        .drop("matches")
        .sortWithinPartitions("user_id")
    )


def _segment_profiles(assignments: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``(segment, users, category, mean_share)`` for each segment's purchased categories."""
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("users"))
    return (
        counts.join(assignments, "user_id")
        .groupBy("segment", "category")
        .agg(F.sum(col("matches") / col("matched_rows")).alias("shares"))
        .join(segment_sizes, "segment")
        .withColumn("mean_share", col("shares") / col("users"))
        .select("segment", "users", "category", "mean_share")
    )
