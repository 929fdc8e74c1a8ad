"""Detect distribution drift between a receipts export and the stored tables.

Each dataset is first aggregated to value counts in a single pass. Distances are exact, using
integer arithmetic until the final division.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from tillroll.functions.scalars import sum_or_zero
from tillroll.ingest import normalize
from tillroll.operators.joins import union_all
from tillroll.operators.quantiles import banded_running_counts
from tillroll.session import create_small_dataframe
from tillroll.sources.exports import Export
from tillroll.sources.scratch import Intermediates, materialize
from tillroll.sources.tables import Tables

MAX_DISTANCE = 0.1

MONITORED_COLUMNS = {
    "receipts": [
        "bonus_points_earned",
        "points_earned",
        "item_count",
        "total_spent",
        "status",
        "bonus_reason",
    ],
    "items": ["item_price", "final_price", "quantity_purchased", "barcode"],
}
TOTAL_COLUMNS = ["old_values", "new_values", "old_nulls", "new_nulls"]


def export_drift(
    baseline: Tables, export: Export, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return old and new value and null counts, distance and ``drifted`` per monitored column.

    Numeric columns use the Kolmogorov-Smirnov distance (the largest difference between the
    empirical CDFs) and string columns use total variation distance. NaN is treated as null. If
    either dataset has no non-null values, the distance is null and ``drifted`` is false.
    """
    spark = baseline.receipts.sparkSession
    with Intermediates() as scratch:
        parsed_df = normalize.stage_export(spark, "receipts", export, scratch.table)
        valid_df = normalize.get_valid_lines(parsed_df)
        incoming = baseline.replacing(
            receipts=valid_df, items=normalize.receipt_items(valid_df)
        )
        counts_df = scratch.table(
            union_all(
                [
                    _unpivot_monitored_columns(baseline, is_new=False),
                    _unpivot_monitored_columns(incoming, is_new=True),
                ]
            )
            .groupBy("column_name", "number", "text")
            .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        )
        has_value = isnotnull("number") | isnotnull("text")
        sum_exprs = [
            sum_or_zero(when(condition, col(dataset))).alias(f"{dataset}_{kind}")
            for kind, condition in [("values", has_value), ("nulls", ~has_value)]
            for dataset in ("old", "new")
        ]
        totals_df = scratch.table(counts_df.groupBy("column_name").agg(*sum_exprs))
        columns = [
            (table, column)
            for table, names in MONITORED_COLUMNS.items()
            for column in names
        ]
        has_drifted = coalesce(F.round("distance", 9) > max_distance, lit(False))
        return materialize(
            create_small_dataframe(
                spark, columns, "table_name string, column_name string"
            )
            .join(totals_df, "column_name", "left")
            .join(
                _distances(counts_df.filter(has_value), totals_df),
                "column_name",
                "left",
            )
            .fillna(0, TOTAL_COLUMNS)
            .select(
                "table_name",
                "column_name",
                *TOTAL_COLUMNS,
                "distance",
                has_drifted.alias("drifted"),
            )
        )


def _unpivot_monitored_columns(tables: Tables, is_new: bool) -> DataFrame:
    def build_value_struct(name: str, data_type: str) -> Column:
        value, null_value = col(name), lit(None)
        numeric_value, string_value = (
            (null_value, value) if data_type == "string" else (value, null_value)
        )
        return struct(
            lit(name).alias("column_name"),
            nanvl(numeric_value.cast("double"), lit(None)).alias("number"),
            string_value.cast("string").alias("text"),
        )

    def unpivot(df: DataFrame) -> DataFrame:
        value_structs = array(*(build_value_struct(*column) for column in df.dtypes))
        return df.select(inline(value_structs), lit(is_new).alias("is_new"))

    return union_all(
        unpivot(tables[table].select(names))
        for table, names in MONITORED_COLUMNS.items()
    )


def _distances(counts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Compute the distance between the old and new distributions of each column.

    Here ``count`` is the difference in a value's relative frequency, scaled by ``denominator``.
    """
    old_total, new_total = (
        col(name).cast("decimal(18, 0)") for name in TOTAL_COLUMNS[:2]
    )
    # Safe to broadcast: the totals have one row per monitored column.
    diffs_df = counts_df.join(broadcast(totals_df), "column_name").select(
        "column_name",
        (old_total * new_total).alias("denominator"),
        "number",
        (col("old") * new_total - col("new") * old_total).alias("count"),
    )
    cumulative_df = banded_running_counts(
        diffs_df.dropna(subset="number"), ["column_name"], "number"
    )
    group_keys = ["column_name", "denominator"]
    ks_df = cumulative_df.groupBy(group_keys).agg(
        F.max(F.abs("below")).cast("double").alias("gap")
    )
    total_variation_df = (
        diffs_df.filter(isnull("number"))
        .groupBy(group_keys)
        .agg(F.sum(F.abs("count")) * 0.5)
    )
    distance = try_divide("gap", col("denominator").cast("double"))
    return ks_df.union(total_variation_df).select(
        "column_name", distance.alias("distance")
    )
