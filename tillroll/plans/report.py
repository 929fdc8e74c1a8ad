"""Build the stakeholder report: answer six business questions and write the results as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillroll.functions.scalars import format_count, format_money, month_label
from tillroll.operators.joins import join_on_groups, union_all
from tillroll.plans.incremental import merge_exports
from tillroll.quality.items import bad_items_per_receipt
from tillroll.reports import brands, statuses
from tillroll.reports.purchases import build_brand_purchases, flag_known_users
from tillroll.session import create_small_dataframe
from tillroll.sources.exports import Exports
from tillroll.sources.runs import new_run
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse

QUALITY_QUESTION = 0
HEADINGS = {
    1: "Brands on the most receipts",
    2: "Brand ranking by purchase month",
    3: "Average spend on accepted and rejected receipts",
    4: "Units bought on accepted and rejected receipts",
    5: "Brand with the most spend by known users",
    6: "Brand with the most transactions by known users",
}


def answer_questions(tables: Tables) -> DataFrame:
    """Return all six answers as ``(question, label, month, brand_rank, figure, figure_text)``.

    The four brand questions share one pass over the purchases. Each receipt has one month and one
    user, so totals by month and ``known_user`` are additive and can be rolled up for each question.
    """
    receipts = flag_known_users(tables.receipts, tables.users.select("user_id"))
    month = month_label("purchase_date").alias("month")
    purchases = build_brand_purchases(
        tables.replacing(receipts=receipts), month, "known_user"
    )
    totals = materialize(
        brands.aggregate_brand_totals(purchases, "month", "known_user")
    )
    known_user_totals = _aggregate_totals(totals.filter("known_user"))
    ranking = brands.select_monthly_top_brands(_aggregate_totals(totals, "month"))
    return union_all(
        [
            _counts(
                1,
                brands.select_top_by_receipts(_aggregate_totals(totals)),
                "name",
                "receipt_count",
                "receipts",
            ),
            _counts(2, ranking, "brand_name", "receipt_count", "receipts"),
            _amount_answer_rows(
                3, statuses.avg_spend_by_status(tables), "status", "avg_spend"
            ),
            _counts(
                4, statuses.items_by_status(tables), "status", "total_items", "items"
            ),
            _amount_answer_rows(
                5, brands.select_top_by_spend(known_user_totals), "name", "total_spend"
            ),
            _counts(
                6,
                brands.select_top_by_transactions(known_user_totals),
                "name",
                "txn_count",
                "transactions",
            ),
        ]
    )


def quality_findings(tables: Tables) -> DataFrame:
    """Return the receipts with bad items, using the same schema as the answers."""
    findings = bad_items_per_receipt(tables.items)
    return _counts(
        QUALITY_QUESTION, findings, "receipt_id", "issue_count", "bad item(s)"
    )


def report_lines(answers: DataFrame) -> DataFrame:
    """Return ``(question, line)`` in display order: each question's heading, then its answers."""
    headings = create_small_dataframe(
        answers.sparkSession,
        [
            (question, f"{question}. {heading}")
            for question, heading in HEADINGS.items()
        ],
        "question int, line string",
    )
    rank_prefix = concat(
        coalesce("month", lit("(no month)")), lit(" #"), col("brand_rank")
    )
    entries = answers.withColumn(
        "line", concat(lit("  "), concat_ws(" ", rank_prefix, _format_entry()))
    )
    return (
        entries.withColumn("is_entry", lit(True))
        .unionByName(headings, allowMissingColumns=True)
        .orderBy("question", "is_entry", "month", "brand_rank", desc("figure"), "label")
        .select("question", "line")
    )


def write_report(tables: Tables, target: str) -> DataFrame:
    """Write the report as UTF-8 text in a new run under ``target`` and return its answers."""
    with new_run(tables.receipts.sparkSession, target) as folder:
        return _write_answers(tables, folder)


def report_folder(warehouse: Warehouse) -> str:
    """Return the default output folder for a warehouse's reports."""
    return f"{warehouse.root}/_reports"


def check_and_report(tables: Tables, target: str) -> DataFrame:
    """Write the quality findings and the report in a new run under ``target`` and return both."""
    findings = materialize(quality_findings(tables))
    with new_run(findings.sparkSession, target) as folder:
        findings.select(concat(lit("Receipt "), _format_entry())).write.text(
            f"{folder}/quality"
        )
        return findings.unionByName(_write_answers(tables, folder))


def merge_and_report(
    exports: Exports, warehouse: Warehouse, target: str | None = None
) -> DataFrame:
    """Merge exports in a single commit, write the new findings and report, and return the diff."""
    tables_before = warehouse.tables()
    merge_exports(exports, warehouse)
    report_after = check_and_report(
        warehouse.tables(), target or report_folder(warehouse)
    )
    return diff_reports(
        quality_findings(tables_before).unionByName(answer_questions(tables_before)),
        report_after,
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of findings and answers. ``presence`` shows which sides contain each row."""
    join_keys = ["question", "label", "month"]

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select(*join_keys, struct("figure", "brand_rank").alias(name))

    presence = when(isnull("after"), "before").when(isnull("before"), "after")
    return join_on_groups(
        pack_metrics(before, "before"), pack_metrics(after, "after"), join_keys, "full"
    ).select(
        *join_keys,
        presence.otherwise("both").alias("presence"),
        *(
            col(f"{name}.figure").alias(f"figure_{name}")
            for name in ("before", "after")
        ),
        *(
            col(f"{name}.brand_rank").alias(f"rank_{name}")
            for name in ("before", "after")
        ),
    )


def _write_answers(tables: Tables, folder: str) -> DataFrame:
    answers = materialize(answer_questions(tables))
    report_lines(answers).select("line").write.text(f"{folder}/report")
    return answers


def _aggregate_totals(totals: DataFrame, *group_columns: str) -> DataFrame:
    return totals.groupBy("name", *group_columns).agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.sum("total_spend").alias("total_spend"),
    )


def _counts(
    question: int, df: DataFrame, label_column: str, metric_column: str, unit: str
) -> DataFrame:
    return _answer_rows(
        question,
        df,
        label_column,
        metric_column,
        format_count(col(metric_column), unit),
    )


def _amount_answer_rows(
    question: int, df: DataFrame, label_column: str, metric_column: str
) -> DataFrame:
    return _answer_rows(
        question, df, label_column, metric_column, format_money(col(metric_column))
    )


def _answer_rows(
    question: int,
    df: DataFrame,
    label_column: str,
    metric_column: str,
    metric_text: Column,
) -> DataFrame:
    def get_column_or_null(column: str, data_type: str) -> Column:
        return (
            col(column)
            if column in df.columns
            else lit(None).cast(data_type).alias(column)
        )

    return df.select(
        lit(question).alias("question"),
        col(label_column).alias("label"),
        get_column_or_null("month", "string"),
        get_column_or_null("brand_rank", "int"),
        col(metric_column).cast("double").alias("figure"),
        metric_text.alias("figure_text"),
    )


def _format_entry() -> Column:
    """Format a label and its metric as one line, replacing line breaks in the label with spaces."""
    label = coalesce(regexp_replace("label", r"\R", " "), lit("(no name)"))
    return concat(label, lit(" — "), coalesce("figure_text", lit("(no figure)")))
