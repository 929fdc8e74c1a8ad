"""Warehouse validation: check that required columns exist and that report queries run."""

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tillroll.operators.joins import union_all
from tillroll.quality.checks import Checks, run_checks
from tillroll.quality.profile import column_totals
from tillroll.reports import brands, statuses
from tillroll.schema import TABLES
from tillroll.session import run_in_parallel, create_small_dataframe
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import MissingTableError

log = logging.getLogger(__name__)

FAILING_OUTCOMES = ("missing", "failed")

# The (label column, metric column) pair for each standard check and report query.
SUMMARY_COLUMNS = {
    "negative_prices": ("item_id", "final_price"),
    "repeated_receipt_ids": ("receipt_id", None),
    "receipts_without_items": ("receipt_id", "total_spent"),
    "points_on_rejected": ("receipt_id", "points_earned"),
    "top_brands_by_receipts": ("name", None),
    "monthly_brand_ranking": ("brand_name", "receipt_count"),
    "avg_spend_by_status": ("status", "avg_spend"),
    "items_by_status": ("status", "total_items"),
    "top_brand_by_spend": ("name", "total_spend"),
}


def missing_columns(tables: Tables, table_name: str) -> list[str]:
    """Return a table's missing required columns in order, or all of them if it does not exist.

    Matching is case-sensitive. Data types, column order and extra columns are ignored.
    """
    try:
        actual_columns = set(tables[table_name].columns)
    except (AnalysisException, MissingTableError) as error:
        log.error("Table %s cannot be read: %s", table_name, error)
        actual_columns = set()
    return [
        column
        for column in TABLES[table_name].column_names
        if column not in actual_columns
    ]


def check_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ``(table_name, column_name, present)`` for every required column."""
    missing_by_table = run_in_parallel(
        spark, lambda name: missing_columns(tables, name), TABLES
    )
    rows = [
        (name, column, column not in missing_by_table[name])
        for name, spec in TABLES.items()
        for column in spec.column_names
    ]
    return create_small_dataframe(
        spark, rows, "table_name string, column_name string, present boolean"
    )


def check_column_contents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extend ``check_columns`` with a non-null count, ``filled_rows``, to detect all-null columns."""
    presence_df = check_columns(spark, tables)
    readable_tables = {
        row.table_name for row in presence_df.filter("present").collect()
    }
    if not readable_tables:
        return presence_df.withColumn("filled_rows", lit(None).cast("bigint"))
    totals_df = union_all(
        column_totals(tables[name], name) for name in sorted(readable_tables)
    )
    non_null_count = (col("row_count") - col("null_count")).alias("filled_rows")
    joined_df = presence_df.join(totals_df, ["table_name", "column_name"], "left")
    return joined_df.select(*presence_df.columns, non_null_count)


def report_checks(tables: Tables) -> Checks:
    """Wrap the report queries as checks, so that validation runs the production code."""
    return {
        "top_brands_by_receipts": lambda: brands.top_brands_by_receipts(tables).select(
            "name"
        ),
        "monthly_brand_ranking": lambda: brands.monthly_brand_ranking(tables),
        "avg_spend_by_status": lambda: statuses.avg_spend_by_status(tables),
        "items_by_status": lambda: statuses.items_by_status(tables),
        "top_brand_by_spend": lambda: brands.top_brand_by_spend(tables),
    }


def list_findings(spark: SparkSession, findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of all checks as ``(check_name, label, month, figure)``.

    A check that is not in ``SUMMARY_COLUMNS`` uses its first column as the label.
    """

    def select_summary_columns(check_name: str, df: DataFrame) -> DataFrame:
        def get_column_or_default(column: str | None, default: Column) -> Column:
            return df[column] if column in df.columns else default

        label_column, metric_column = SUMMARY_COLUMNS.get(check_name, (None, None))
        return df.select(
            lit(check_name).alias("check_name"),
            get_column_or_default(label_column, df[0]).cast("string").alias("label"),
            get_column_or_default("month", lit(None)).cast("string").alias("month"),
            get_column_or_default(metric_column, lit(None))
            .try_cast("double")
            .alias("figure"),
        )

    empty_df = create_small_dataframe(
        spark, [], "check_name string, label string, month string, figure double"
    )
    return union_all(
        [empty_df, *(select_summary_columns(name, df) for name, df in findings.items())]
    )


def validate(
    spark: SparkSession, tables: Tables, target: str | None = None
) -> DataFrame:
    """Run the column and report checks on tables opened with ``as_found``.

    A failed check does not stop the others. If ``target`` is set, report results are written there.
    """
    column_results_df = check_columns(spark, tables).select(
        concat_ws(".", "table_name", "column_name").alias("check_name"),
        lit("column").alias("kind"),
        when(col("present"), "present").otherwise("missing").alias("outcome"),
    )
    report_results_df = run_checks(spark, report_checks(tables), target).select(
        "check_name", lit("query").alias("kind"), "outcome", "row_count"
    )
    return column_results_df.unionByName(report_results_df, allowMissingColumns=True)
