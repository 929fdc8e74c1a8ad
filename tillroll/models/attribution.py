"""Infer brands for items with no catalog match, and missing categories for catalog entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    substring_index,
    transform,
    when,
)

from tillroll.functions.scalars import (
    has_text,
    is_product_description,
    normalize_description,
)
from tillroll.models import clues, evaluation
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

# Keys with this suffix are excluded from training, so accuracy is measured on unseen products.
HOLDOUT_SUFFIX = "7"


def infer_item_brands(tables: Tables, folder: str) -> DataFrame:
    """Predict a brand from the description of each item that is unmatched or held out.

    Training and scoring use distinct normalized descriptions, so a product is one row regardless
    of sales volume. The model and its accuracy are saved to ``folder``.
    """
    unambiguous_brands = (
        tables.brands.groupBy("barcode")
        .agg(F.min("name").alias("known_name"), F.max("name").alias("last_name"))
        .filter(col("known_name") == col("last_name"))
        .drop("last_name")
    )
    is_training = isnotnull("known_name") & ~col("barcode").endswith(HOLDOUT_SUFFIX)

    def prepare_items(df: DataFrame, spread_by: str) -> DataFrame:
        joined = join_dimension(
            df, unambiguous_brands, "barcode", "left", spread_by=spread_by
        )
        normalized = joined.withColumn("wording", normalize_description("description"))
        return normalized.filter(is_product_description(col("wording")))

    line_counts = tables.items.groupBy("barcode", "description").count()
    lines = prepare_items(materialize(line_counts), "description")
    model_path = f"{folder}/model"
    clues.fit_and_save(
        _description_features(_normalize_brand_labels(lines.filter(is_training))),
        model_path,
    )

    inference_lines = lines.filter(~is_training)
    inference_features = _description_features(
        inference_lines.select("wording").distinct()
    )
    predictions = materialize(clues.predict(inference_features, "wording", model_path))
    scored = join_dimension(
        inference_lines, predictions, "wording", spread_by="barcode"
    )
    is_correct = normalize_description("label") == normalize_description("known_name")
    metrics = evaluation.accuracy(
        scored.dropna(subset="known_name"), is_correct, col("count")
    )
    evaluation.record_metrics(predictions.sparkSession, folder, metrics)

    items = prepare_items(tables.items, "item_id").filter(~is_training)
    return join_dimension(
        items, predictions, "wording", "left", spread_by="item_id"
    ).select("item_id", "known_name", col("label").alias("predicted_name"))


def infer_categories(tables: Tables, folder: str) -> DataFrame:
    """Predict a category for each catalog entry that lacks one or is held out.

    The features are the entry's name, code and manufacturer, plus word stems from items with its
    barcode. The model and its accuracy are saved to ``folder``.
    """
    entries = tables.brands.withColumn(
        "label", when(has_text("category"), col("category"))
    )
    is_training = isnotnull("label") & ~col("brand_id").endswith(HOLDOUT_SUFFIX)

    catalog_features = array(
        *(
            _prefixed_feature(name, normalize_description(name))
            for name in ("name", "brand_code", "cpg_id")
        )
    )
    item_stems = (
        tables.items.filter(has_text("barcode"))
        .select("barcode", "description")
        .distinct()
        .filter(is_product_description(normalize_description("description")))
        .select(
            "barcode",
            explode(clues.word_stems(normalize_description("description"))).alias(
                "clue"
            ),
        )
        .distinct()
    )
    barcode_lookup = entries.select("barcode", "brand_id", "label")
    entry_features = materialize(
        entries.select(
            "brand_id", "label", clues.explode_features(catalog_features)
        ).unionByName(
            join_dimension(
                item_stems, barcode_lookup, "barcode", spread_by="clue"
            ).drop("barcode")
        )
    )

    model_path = f"{folder}/model"
    clues.fit_and_save(entry_features.filter(is_training), model_path)
    predictions = clues.predict(
        entry_features.filter(~is_training).drop("label"), "brand_id", model_path
    )
    scored = materialize(
        entries.filter(~is_training)
        .select("brand_id", col("label").alias("known_category"))
        .join(
            predictions.withColumnRenamed("label", "predicted_category"),
            "brand_id",
            "left",
        )
    )
    is_correct = col("predicted_category") == col("known_category")
    metrics = evaluation.accuracy(scored.dropna(subset="known_category"), is_correct)
    evaluation.record_metrics(scored.sparkSession, folder, metrics)
    return scored


def _normalize_brand_labels(train_df: DataFrame) -> DataFrame:
    """Label descriptions with their brand's most frequent spelling, so variants share one class."""
    normalized = train_df.withColumn("brand", normalize_description("known_name"))
    canonical_labels = (
        normalized.groupBy("brand", "known_name")
        .agg(F.sum("count").alias("uses"))
        .groupBy("brand")
        .agg(min_by("known_name", struct(-col("uses"), "known_name")).alias("label"))
    )
    descriptions = normalized.select("wording", "brand").distinct()
    return join_dimension(
        descriptions, canonical_labels, "brand", spread_by="wording"
    ).drop("brand")


def _description_features(df: DataFrame) -> DataFrame:
    """Extract the full text, the first word, and each stem paired with the first as features.

    Receipts print the brand first, if at all. The later words disambiguate similar brands.
    """
    text, stems = col("wording"), col("stems")
    first_stem = get(stems, 0)
    text_features = array(
        _prefixed_feature("wording", text),
        _prefixed_feature("first_word", substring_index(text, " ", 1)),
    )
    stem_pairs = transform(stems, lambda stem: concat_ws(" ", first_stem, stem))
    return df.withColumn("stems", clues.word_stems(text)).select(
        *df.columns, clues.explode_features(concat(text_features, stem_pairs))
    )


def _prefixed_feature(prefix: str, text: Column) -> Column:
    return concat(lit(f"{prefix}="), nullif(text, lit("")))
