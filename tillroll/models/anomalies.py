"""Rank receipts by an unsupervised anomaly score that needs no hand-written rules.

For each receipt measure, the surprisal is the negative log of the fraction of receipts that are
at least as extreme in the same tail; the score is the sum. This is the empirical-distribution
outlier score of Li et al., "ECOD" (2022), computed on log-scale bins so that it needs only counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    log,
    struct,
)

from tillroll.functions.scalars import signed_log
from tillroll.models.receipt_features import with_line_statistics
from tillroll.operators.joins import join_dimension
from tillroll.operators.quantiles import banded_running_counts, running_counts
from tillroll.quality.items import with_median_prices
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

BINS_PER_LOG_UNIT = 8
# With three prices per barcode, the median is robust to one misread price.
MIN_PRICES = 3


def anomaly_scores(tables: Tables) -> DataFrame:
    """Return each receipt's ``anomaly_score`` and ``anomaly_rank``, where 1 is the most anomalous.

    ``main_reason`` is the measure contributing most to the score, and ``main_value`` is its value.
    """
    measures = {name: value.cast("double") for name, value in _measures().items()}
    markups = (
        with_median_prices(tables.items, MIN_PRICES)
        .groupBy("receipt_id")
        .agg(
            F.max(col("final_price") / col("median_price")).alias("times_usual_price"),
            F.max(col("final_price") - col("median_price")).alias("above_usual_price"),
        )
    )
    receipts_with_markups = tables.receipts.join(markups, "receipt_id", "left")
    receipts = with_line_statistics(receipts_with_markups, tables.items).select(
        "receipt_id", *(value.alias(name) for name, value in measures.items())
    )
    binned_measures = (
        materialize(receipts)
        .unpivot("receipt_id", list(measures), "measure", "value")
        .dropna()
        .withColumn("bin", F.round(signed_log("value") * BINS_PER_LOG_UNIT))
    )
    surprisals = materialize(
        _surprisal_per_bin(binned_measures.groupBy("measure", "bin").count())
    )

    top_contributor = F.max(struct("surprise", "measure", "value"))
    scores = materialize(
        join_dimension(
            binned_measures, surprisals, ["measure", "bin"], spread_by="receipt_id"
        )
        .groupBy("receipt_id")
        .agg(
            F.round(F.sum("surprise"), 3).alias("anomaly_score"),
            top_contributor["measure"].alias("main_reason"),
            top_contributor["value"].alias("main_value"),
        )
    )
    n_higher = col("total") - col("below") - col("count")
    ranks = banded_running_counts(
        scores.groupBy("anomaly_score").count(), [], "anomaly_score"
    )
    ranks = materialize(
        ranks.select("anomaly_score", (n_higher + 1).alias("anomaly_rank"))
    )
    return join_dimension(
        scores, ranks, "anomaly_score", spread_by="receipt_id"
    ).select("receipt_id", "anomaly_rank", "anomaly_score", "main_reason", "main_value")


def _measures() -> dict[str, Column]:
    base_points = col("points_earned") - coalesce("bonus_points_earned", lit(0))
    return {
        "total_spent": col("total_spent"),
        "total_minus_lines": F.round(col("total_spent") - col("line_total"), 2),
        "count_minus_units": col("item_count") - col("units"),
        "bonus_points": col("bonus_points_earned"),
        "points_per_dollar": base_points / (F.abs("total_spent") + 1),
        "days_to_scan": datediff("scanned_date", "purchase_date"),
        "days_in_review": datediff("finished_date", "scanned_date"),
        "days_to_award": datediff("points_awarded_date", "finished_date"),
        "item_rows": coalesce("item_rows", lit(0)),
        "highest_price": col("highest_price"),
        "times_usual_price": greatest("times_usual_price", lit(1)),
        "above_usual_price": greatest("above_usual_price", lit(0)),
        "highest_quantity": col("highest_quantity"),
        "missing_barcode_share": col("missing_barcode_share"),
    }


def _surprisal_per_bin(histogram: DataFrame) -> DataFrame:
    at_or_below = col("below") + col("count")
    at_or_above = col("total") - col("below")
    surprisal = -log(least(at_or_below, at_or_above) / col("total"))
    cumulative_counts = running_counts(histogram, ["measure"], "bin")
    return cumulative_counts.select("measure", "bin", surprisal.alias("surprise"))
