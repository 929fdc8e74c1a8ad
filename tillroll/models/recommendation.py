"""Brand recommendations using item-to-item collaborative filtering.

Brands are compared by the cosine similarity of their buyer sets. A candidate's score is the sum of
its similarities to the user's purchased brands. Model size scales with the catalog, not the user
count, and unlike matrix factorization it never collects a popular brand's buyers in one task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
)

from tillroll.models import evaluation
from tillroll.operators.cooccurrence import cooccurrence_counts
from tillroll.operators.joins import join_dimension
from tillroll.operators.sizing import num_partitions_for
from tillroll.reports.purchases import build_brand_purchases
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse

NUM_RECOMMENDATIONS = 10
# Added to the cosine denominator to dampen similarities between brands with few buyers.
SHRINKAGE = 10
# Input sizes for each scoring task. Neither affects the result.
USERS_PER_SHARD = 50_000
LINKS_PER_BLOCK = 2_000_000


def recommend_brands(
    tables: Tables, folder: str, picks: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the top unpurchased brands for each buyer, as of the holdout cutoff.

    Saves the model to ``folder``, along with holdout hit counts for both the model and a
    popularity baseline. The baseline also pads recommendation lists that are too short.
    """
    is_past = col("scanned_date") <= evaluation.holdout_cutoff(tables.receipts)
    purchases = materialize(
        build_brand_purchases(tables, "user_id", is_past.alias("is_past"))
        .select("user_id", "name", "is_past")
        .dropna()
        .distinct()
    )
    model = Warehouse(purchases.sparkSession, f"{folder}/model")
    model.replace(_fit(purchases.filter("is_past")))

    brand_index = model.read("names")
    indexed = join_dimension(purchases, brand_index, "name", spread_by="user_id")
    train = indexed.filter("is_past")
    holdout = indexed.filter(~col("is_past"))
    histories = materialize(
        train.groupBy("user_id").agg(collect_list("name_no").alias("bought"))
    )
    baseline = _most_popular_unpurchased(histories, brand_index.count(), picks)
    candidates = (
        _score_candidates(histories, model.read("neighbours"), picks)
        .unionByName(baseline, allowMissingColumns=True)
        .groupBy("user_id", "name_no")
        .agg(coalesce(F.max("score"), lit(0.0)).alias("score"))
    )
    recommendations = materialize(_top_k_per_user(candidates, picks))

    def count_hits(predictions: DataFrame) -> int:
        return predictions.join(holdout, ["user_id", "name_no"], "left_semi").count()

    metrics = {
        "hits": count_hits(recommendations),
        "baseline_hits": count_hits(baseline),
    }
    evaluation.record_metrics(purchases.sparkSession, folder, metrics)
    with_names = join_dimension(
        recommendations, brand_index, "name_no", spread_by="user_id"
    )
    return with_names.select("user_id", "pick_rank", "name", "score")


def _fit(purchases: DataFrame) -> dict[str, DataFrame]:
    """Index brand names by descending popularity and compute their pairwise similarities."""
    brand_index = materialize(
        purchases.groupBy("name")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "name_no", row_number().over(Window.orderBy(desc("buyers"), "name"))
        )
    )
    similarity = col("groups") / (sqrt("buyers_a") * sqrt("buyers_b") + SHRINKAGE)
    both_directions = explode(create_map("a", "b", "b", "a")).alias(
        "bought_no", "name_no"
    )
    neighbours = (
        cooccurrence_counts(purchases, "user_id", "name")
        .join(brand_index.toDF("member_a", "buyers_a", "a"), "member_a")
        .join(brand_index.toDF("member_b", "buyers_b", "b"), "member_b")
        .select(both_directions, similarity.alias("similarity"))
    )
    return {"names": brand_index, "neighbours": neighbours}


def _score_candidates(
    histories: DataFrame, neighbours: DataFrame, picks: int
) -> DataFrame:
    """Return ``(user_id, name_no, score)`` for each user's top unpurchased brands per block.

    Scores are the product of the purchase and similarity matrices. Each tile pairs a user shard
    with a brand block and all of its incoming edges, so scores are fully computed within a tile
    and no partial scores are emitted. The overall top k is a subset of the per-block top k.
    """
    num_shards = num_partitions_for(histories, USERS_PER_SHARD)
    num_blocks = max(1, math.ceil(neighbours.count() / LINKS_PER_BLOCK))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled = df.withColumn("tile", col("shard") * num_blocks + col("block"))
        return tiled.repartitionById(num_shards * num_blocks, "tile").groupBy("tile")

    users = histories.withColumn("shard", pmod(F.hash("user_id"), lit(num_shards)))
    edges = neighbours.groupBy(
        "bought_no", (col("name_no") % num_blocks).alias("block")
    ).agg(collect_list(struct("name_no", "similarity")).alias("links"))
    edges = edges.select("bought_no", "block", "links.name_no", "links.similarity")
    return (
        group_by_tile(users.withColumn("block", explode_range(num_blocks)))
        .cogroup(group_by_tile(edges.withColumn("shard", explode_range(num_shards))))
        .applyInArrow(
            lambda shard, block: _score_tile(shard, block, picks),
            "user_id string, name_no int, score double",
        )
    )


def _score_tile(users: pa.Table, edges: pa.Table, picks: int) -> pa.Table:
    """Return each user's top unpurchased brands by similarity sum, in ``_top_k_per_user`` order."""
    targets, similarities = (
        edges[name].combine_chunks() for name in ("name_no", "similarity")
    )
    brand_ids, columns = np.unique(targets.flatten().to_numpy(), return_inverse=True)
    sources = edges["bought_no"].to_pylist()
    ends = np.cumsum(targets.value_lengths().to_numpy())
    columns_by_source = dict(zip(sources, np.split(columns, ends)))
    weights_by_source = dict(
        zip(sources, np.split(similarities.flatten().to_numpy(), ends))
    )
    column_by_brand = {brand: column for column, brand in enumerate(brand_ids.tolist())}

    top_ids = np.zeros((len(users), min(picks, len(brand_ids))), np.int32)
    scores = np.zeros(top_ids.shape)
    for row, history in enumerate(users["bought"]):
        purchased = np.sort(history.values.to_numpy()).tolist()
        if not (
            source_brands := [
                brand for brand in purchased if brand in columns_by_source
            ]
        ):
            continue
        sums = np.bincount(
            np.concatenate([columns_by_source[brand] for brand in source_brands]),
            np.concatenate([weights_by_source[brand] for brand in source_brands]),
            len(brand_ids),
        )
        sums[
            [column_by_brand[brand] for brand in purchased if brand in column_by_brand]
        ] = 0
        candidates = np.flatnonzero(sums)
        rounded = sums[candidates].round(9)
        top = np.argsort(-rounded, kind="stable")[:picks]
        top_ids[row, : len(top)], scores[row, : len(top)] = (
            brand_ids[candidates[top]],
            rounded[top],
        )
    # Brand IDs start at 1, so 0 marks an empty slot.
    filled = np.nonzero(top_ids)
    return pa.table(
        [users["user_id"].take(filled[0]), top_ids[filled], scores[filled]],
        ["user_id", "name_no", "score"],
    )


def _most_popular_unpurchased(
    histories: DataFrame, num_brands: int, picks: int
) -> DataFrame:
    """Return each user's lowest unpurchased brand IDs. Array sizes are bounded by the catalog."""
    candidates = sequence(lit(1), least(size("bought") + picks, lit(num_brands)))
    unpurchased = F.slice(array_except(candidates, "bought"), 1, picks)
    return histories.select("user_id", explode(unpurchased).alias("name_no"))


def _top_k_per_user(scores: DataFrame, picks: int) -> DataFrame:
    """Return each user's top scores with their ``pick_rank``. Ties go to the more popular brand."""
    window = Window.partitionBy("user_id").orderBy(desc("score"), "name_no")
    ranked = scores.withColumn("pick_rank", row_number().over(window))
    return ranked.filter(col("pick_rank") <= picks)
