"""Evaluate the models on holdout data."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import assert_rows_equal, get_executed_plan, run_sql, collect_tuples
from tillroll.models import (
    attribution,
    clues,
    forecast,
    lapse,
    queries,
    recommendation,
    rejection,
)
from tillroll.models.evaluation import holdout_cutoff
from tillroll.session import create_small_dataframe
from tillroll.sources.data_folder import read_tables
from tillroll.sources.runs import get_latest_run

EARLY_DATE = date(2024, 1, 1)
CUTOFF = "(SELECT max(scanned_date) - 90 FROM receipts)"
PURCHASES = "receipts JOIN receipt_items USING (receipt_id) JOIN brands USING (barcode)"


def read_metrics(target: Path) -> dict:
    return json.loads((target / "run-000001" / "metrics.json").read_text())


def area_under_roc(rows: list[tuple]) -> float:
    positives = np.array([score for label, score in rows if label == 1])
    negatives = np.array([score for label, score in rows if label == 0])
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def test_rejection_model_uses_only_scan_time_features(spark, sample_data, tmp_path):
    scored_df = queries.predict_receipt_rejection(spark, sample_data, str(tmp_path))
    expected_sql = f"""
        SELECT receipt_id, CASE upper(status) WHEN 'REJECTED' THEN 1 WHEN 'ACCEPTED' THEN 0 END
        FROM receipts WHERE scanned_date > {CUTOFF}
    """
    assert_rows_equal(
        scored_df.select("receipt_id", "label"),
        collect_tuples(run_sql(sample_data, expected_sql)),
    )
    auc = area_under_roc(
        collect_tuples(scored_df.select("label", "reject_probability"))
    )
    assert auc >= 0.70
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)

    tables = read_tables(spark, sample_data)
    is_train = col("scanned_date") <= holdout_cutoff(tables.receipts)
    review_columns = [
        "status",
        "points_earned",
        "bonus_points_earned",
        "finished_date",
        "modify_date",
    ]
    masked_columns = {name: when(is_train, col(name)) for name in review_columns}
    masked_df = tables.receipts.withColumns(masked_columns)
    rescored_df = rejection.predict_rejections(
        tables.replacing(receipts=masked_df), f"{tmp_path}/blind"
    )
    probabilities = dict(collect_tuples(scored_df.drop("label")))
    assert dict(collect_tuples(rescored_df.drop("label"))) == pytest.approx(
        probabilities, abs=1e-6
    )


def test_lapse_model_uses_only_scans_up_to_cutoff(spark, sample_data, tmp_path):
    scored_df = queries.predict_user_lapse(spark, sample_data, str(tmp_path))
    expected_sql = f"""
        SELECT user_id, {CUTOFF} - max(scanned_date) FILTER (scanned_date <= {CUTOFF}) AS idle,
            (max(scanned_date) <= {CUTOFF})::INT
        FROM receipts WHERE user_id IS NOT NULL GROUP BY user_id HAVING idle IS NOT NULL
    """
    assert_rows_equal(
        scored_df.drop("lapse_probability"),
        collect_tuples(run_sql(sample_data, expected_sql)),
    )
    assert (
        area_under_roc(collect_tuples(scored_df.select("label", "lapse_probability")))
        >= 0.75
    )

    tables = read_tables(spark, sample_data)
    is_train = col("scanned_date") <= holdout_cutoff(tables.receipts)
    masked_df = tables.receipts.withColumn("user_id", when(is_train, col("user_id")))
    rescored_df = lapse.predict_lapses(
        tables.replacing(receipts=masked_df), f"{tmp_path}/blind"
    )
    probabilities = dict(
        collect_tuples(scored_df.select("user_id", "lapse_probability"))
    )
    rescored_probabilities = dict(
        collect_tuples(rescored_df.select("user_id", "lapse_probability"))
    )
    assert rescored_probabilities == pytest.approx(probabilities, abs=1e-6)


def test_infers_brands_for_unseen_products(spark, sample_data, tmp_path):
    predictions_df = queries.infer_item_brand(spark, sample_data, str(tmp_path))
    expected_sql = """
        SELECT item_id, known FROM receipt_items
        LEFT JOIN (
            SELECT barcode, min(name) AS known FROM brands
            GROUP BY barcode HAVING count(DISTINCT name) = 1
        ) USING (barcode)
        WHERE upper(trim(description)) NOT IN ('', 'ITEM NOT FOUND')
            AND (known IS NULL OR barcode LIKE '%7')
    """
    assert_rows_equal(
        predictions_df.drop("predicted_name"),
        collect_tuples(run_sql(sample_data, expected_sql)),
    )
    names = collect_tuples(predictions_df.drop("item_id"))
    assert all(predicted is not None for _, predicted in names)
    is_correct = [
        actual.strip().upper() == predicted.strip().upper()
        for actual, predicted in names
        if actual
    ]
    assert read_metrics(tmp_path)["accuracy"] == pytest.approx(np.mean(is_correct))
    assert np.mean(is_correct) >= 0.60


def test_infers_categories_without_label_leakage(spark, sample_data, tmp_path):
    predictions_df = queries.infer_brand_category(spark, sample_data, str(tmp_path))
    expected_sql = """
        SELECT brand_id, nullif(category, '') AS known FROM brands
        WHERE known IS NULL OR brand_id LIKE '%7'
    """
    assert_rows_equal(
        predictions_df.drop("predicted_category"),
        collect_tuples(run_sql(sample_data, expected_sql)),
    )
    categories = collect_tuples(predictions_df.drop("brand_id"))
    assert all(predicted for _, predicted in categories)
    assert (
        np.mean([actual == predicted for actual, predicted in categories if actual])
        >= 0.65
    )

    tables = read_tables(spark, sample_data)
    is_train = ~col("brand_id").endswith(attribution.HOLDOUT_SUFFIX)
    masked_df = tables.brands.withColumn("category", when(is_train, col("category")))
    masked_tables = tables.replacing(brands=masked_df.drop("category_code"))
    rescored_df = attribution.infer_categories(masked_tables, f"{tmp_path}/blind")
    assert_rows_equal(
        rescored_df.drop("known_category"),
        collect_tuples(predictions_df.drop("known_category")),
    )


def test_clusters_users_with_similar_category_shares(spark, sample_data, tmp_path):
    segments_df = queries.cluster_users_by_category(spark, sample_data, str(tmp_path))
    purchases_pdf = run_sql(
        sample_data, f"SELECT user_id, category FROM {PURCHASES}"
    ).to_pandas()
    counts = pd.crosstab(purchases_pdf.user_id, purchases_pdf.category)
    expected = zip(counts.index, counts.sum(axis=1).tolist(), counts.idxmax(axis=1))
    assert_rows_equal(segments_df.drop("segment"), expected)

    shares = counts.div(counts.sum(axis=1), axis=0)
    by_segment = shares.groupby(
        dict(collect_tuples(segments_df.select("user_id", "segment")))
    )
    assert set(by_segment.groups) == set(range(6))
    within_cluster_sse = ((shares - by_segment.transform("mean")) ** 2).to_numpy().sum()
    assert within_cluster_sse <= 0.70 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    profiles = [
        (segment, len(by_segment.groups[segment]), category, share)
        for (segment, category), share in by_segment.mean().stack().items()
        if share > 0
    ]
    assert_rows_equal(
        spark.read.parquet(f"{get_latest_run(spark, str(tmp_path))}/profiles"), profiles
    )


def test_recommendations_exclude_purchased_brands_and_beat_popularity_baseline(
    spark, sample_data, tmp_path
):
    purchases_sql = (
        f"SELECT DISTINCT user_id, name, scanned_date <= {CUTOFF} FROM {PURCHASES}"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, name, is_train in collect_tuples(
        run_sql(sample_data, purchases_sql).drop_null()
    ):
        (train if is_train else holdout)[user].add(name)
    buyer_counts = Counter(name for names in train.values() for name in names)
    popular_brands = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))

    recommendations = defaultdict(list)
    for user, *fields in sorted(
        collect_tuples(queries.recommend_brands(spark, sample_data, str(tmp_path)))
    ):
        recommendations[user].append(fields)
    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for user, purchased in train.items():
        ranks, names, scores = zip(*recommendations[user])
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(names) & buyer_counts.keys() - purchased) == 10
        hits += len(holdout[user] & set(names))
        baseline_hits += len(
            holdout[user] & set([n for n in popular_brands if n not in purchased][:10])
        )
    assert read_metrics(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits >= 1.1 * baseline_hits


def test_short_recommendation_lists_are_padded_with_available_popular_brands(
    spark, data_folder
):
    purchases = {"all": "abcd", "most": "abc", "pair": "ab", "one": "a", "loner": "e"}
    receipts = [
        {"receipt_id": user, "user_id": user, "scanned_date": EARLY_DATE}
        for user in purchases
    ]
    data_dir = data_folder(
        brands=[{"barcode": name, "name": name} for name in "abcde"],
        receipts=[*receipts, {"scanned_date": EARLY_DATE + timedelta(90)}],
        items=[
            {"receipt_id": user, "barcode": name}
            for user in purchases
            for name in purchases[user]
        ],
    )
    recommendations = defaultdict(str)
    for user, _, name, _ in sorted(
        collect_tuples(queries.recommend_brands(spark, data_dir))
    ):
        recommendations[user] += name
    assert recommendations == {
        "all": "e",
        "most": "de",
        "pair": "cde",
        "one": "bcde",
        "loner": "abcd",
    }


def test_least_similar_neighbor_can_be_top_recommendation(spark, data_folder):
    common_brands = [f"usual {n}" for n in range(25)]
    purchases = {
        **{f"regular {n}": common_brands for n in range(3)},
        "explorer": [*common_brands, "niche"],
        **{f"stranger {n}": ["popular"] for n in range(5)},
    }
    receipts = [
        {"receipt_id": user, "user_id": user, "scanned_date": EARLY_DATE}
        for user in purchases
    ]
    data_dir = data_folder(
        brands=[
            {"barcode": name, "name": name}
            for name in [*common_brands, "niche", "popular"]
        ],
        receipts=[*receipts, {"scanned_date": EARLY_DATE + timedelta(90)}],
        items=[
            {"receipt_id": user, "barcode": name}
            for user in purchases
            for name in purchases[user]
        ],
    )
    result_df = (
        queries.recommend_brands(spark, data_dir)
        .where("user_id = 'regular 0'")
        .drop("user_id")
    )
    assert_rows_equal(result_df, [(1, "niche", 25 / 12), (2, "popular", 0.0)])


@pytest.mark.parametrize("links_per_block", [100, 10_000])
def test_recommendations_sum_all_similarities_without_join_fanout(
    spark, data_folder, monkeypatch, links_per_block
):
    rng = random.Random(5)
    names = [f"brand {n}" for n in range(40)]
    purchases = {
        f"u{n}": set(rng.sample(names, rng.choice([1, 2, 4, 9]))) for n in range(60)
    }
    receipts = [
        {"receipt_id": user, "user_id": user, "scanned_date": EARLY_DATE}
        for user in purchases
    ]
    data_dir = data_folder(
        brands=[{"barcode": name, "name": name} for name in names],
        receipts=[*receipts, {"scanned_date": EARLY_DATE + timedelta(90)}],
        items=[
            {"receipt_id": user, "barcode": name}
            for user in purchases
            for name in purchases[user]
        ],
    )
    buyers = {
        name: {user for user in purchases if name in purchases[user]} for name in names
    }

    def similarity(a: set, b: set) -> float:
        return len(a & b) / (len(a) ** 0.5 * len(b) ** 0.5 + recommendation.SHRINKAGE)

    expected = []
    for user, purchased in purchases.items():
        scores = {
            name: round(
                sum(similarity(buyers[name], buyers[brand]) for brand in purchased), 9
            )
            for name in names
            if buyers[name] and name not in purchased
        }
        top_brands = sorted(
            scores, key=lambda name: (-scores[name], -len(buyers[name]), name)
        )[:10]
        expected += [
            (user, rank, name, scores[name]) for rank, name in enumerate(top_brands, 1)
        ]

    plans = []

    def materialize_spy(df, materialize=recommendation.materialize):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(recommendation, "materialize", materialize_spy)
    monkeypatch.setattr(recommendation, "LINKS_PER_BLOCK", links_per_block)
    assert_rows_equal(queries.recommend_brands(spark, data_dir), expected)
    assert plans and not any("Join [bought_no" in plan for plan in plans)


def test_label_ranked_second_for_every_feature_can_be_predicted(spark, tmp_path):
    train_rows = [
        (label, feature)
        for feature in "abc"
        for label in [*[feature.upper()] * 4, *["steady"] * 3]
    ]
    train_rows += [("common", clues.FALLBACK_FEATURE)] * 2 + [
        ("A", clues.FALLBACK_FEATURE)
    ]
    clues.fit_and_save(
        create_small_dataframe(spark, train_rows, "label string, clue string"),
        f"{tmp_path}/model",
    )
    test_rows = [
        (key, feature)
        for key in ("abc", "a", "z")
        for feature in [*key, clues.FALLBACK_FEATURE]
    ]
    test_df = create_small_dataframe(spark, test_rows, "key string, clue string")
    predictions_df = clues.predict(test_df, "key", f"{tmp_path}/model")
    assert_rows_equal(predictions_df, [("abc", "steady"), ("a", "A"), ("z", "common")])


def test_forecast_beats_naive_baseline_without_target_month_leakage(
    spark, sample_data, tmp_path
):
    forecasts_df = queries.forecast_brand_receipts(spark, sample_data, str(tmp_path))
    expected_sql = f"""
        SELECT name,
            count(DISTINCT receipt_id) FILTER (age = 1), count(DISTINCT receipt_id) FILTER (age = 0)
        FROM (SELECT *, date_diff('month', scanned_date, {CUTOFF} + 90) AS age FROM {PURCHASES})
        WHERE name IS NOT NULL GROUP BY name HAVING max(age) > 0
    """
    assert_rows_equal(
        forecasts_df.drop("forecast"),
        collect_tuples(run_sql(sample_data, expected_sql)),
    )
    previous, actual, predicted = np.array(collect_tuples(forecasts_df.drop("name"))).T
    assert predicted.min() >= 0
    assert abs(predicted - actual).sum() < abs(previous - actual).sum()

    tables = read_tables(spark, sample_data)
    latest_date = tables.receipts.agg(F.max("scanned_date")).first()[0]
    truncated_df = tables.receipts.where(
        col("scanned_date") <= latest_date.replace(day=3)
    )
    truncated_tables = tables.replacing(receipts=truncated_df)
    rescored_df = forecast.forecast_brand_receipts(
        truncated_tables, f"{tmp_path}/blind"
    )
    assert_rows_equal(
        rescored_df.select("name", "forecast"),
        collect_tuples(forecasts_df.select("name", "forecast")),
    )


def test_injected_anomalies_rank_highest(spark, data_folder):
    rng = random.Random(7)
    defaults = {
        "scanned_date": EARLY_DATE,
        "purchase_date": EARLY_DATE,
        "finished_date": EARLY_DATE,
        "item_count": 1,
    }
    prices = {f"r{number}": rng.choice([8.0, 10.0, 12.0]) for number in range(200)}
    receipts = [
        {"receipt_id": key, "total_spent": price, **defaults}
        for key, price in prices.items()
    ]
    receipts[1]["total_spent"] *= 100
    receipts[2]["purchase_date"] -= timedelta(900)
    items = [
        {
            "receipt_id": key,
            "barcode": "1",
            "final_price": price,
            "quantity_purchased": 1,
        }
        for key, price in prices.items()
    ]
    scores_df = queries.receipt_anomaly_scores(
        spark, data_folder(receipts=receipts, items=items)
    )
    assert scores_df.count() == 200
    assert_rows_equal(
        scores_df.where("anomaly_rank <= 2").select(
            "receipt_id", "anomaly_rank", "main_reason"
        ),
        [("r1", 1, "total_spent"), ("r2", 2, "days_to_scan")],
    )


def test_most_price_outliers_in_sample_rank_in_top_one_percent(spark, sample_data):
    larger_sample = str(Path(sample_data).with_name("sf0.1"))
    outliers_sql = """
        SELECT DISTINCT receipt_id FROM receipt_items WHERE barcode <> '' AND final_price > 0
        QUALIFY final_price > 50 * median(final_price) OVER (PARTITION BY barcode)
    """
    scores_df = queries.receipt_anomaly_scores(spark, larger_sample)
    ranks = dict(collect_tuples(scores_df.select("receipt_id", "anomaly_rank")))
    outlier_ranks = [
        ranks[key]
        for (key,) in collect_tuples(run_sql(larger_sample, outliers_sql))
        if key in ranks
    ]
    assert len(outlier_ranks) > 50
    assert np.mean(np.array(outlier_ranks) <= len(ranks) / 100) >= 0.75


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (queries.predict_receipt_rejection, "reject_probability"),
        (queries.predict_user_lapse, "lapse_probability"),
        (queries.infer_item_brand, "predicted_name"),
        (queries.infer_brand_category, "predicted_category"),
        (queries.cluster_users_by_category, "segment"),
        (queries.recommend_brands, "score"),
        (queries.forecast_brand_receipts, "forecast"),
        (queries.receipt_anomaly_scores, "anomaly_score"),
    ],
)
def test_predictions_on_messy_data_are_non_null_and_reproducible(
    spark, shuffling_spark, messy_data, tmp_path, query, prediction
):
    target_args = [] if query is queries.receipt_anomaly_scores else [str(tmp_path)]
    first_result = query(shuffling_spark, messy_data, *target_args).toArrow()
    values = first_result[prediction].to_pandas()
    assert len(values) > 0 and values.notna().all()

    # Simulate the partial output of a run interrupted between writes.
    (tmp_path / "run-000002" / "model").mkdir(parents=True)
    rerun_values = (
        query(spark, messy_data, *target_args).toArrow()[prediction].to_pandas()
    )
    if prediction == "segment":
        assert len(rerun_values) == len(values)
    else:
        assert sorted(rerun_values) == pytest.approx(sorted(values), abs=1e-6)
