"""Run named checks and classify each outcome as ``has_rows``, ``empty`` or ``failed``."""

import logging
import re
from collections.abc import Callable, Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.session import write_and_count, run_in_parallel, create_small_dataframe
from tillroll.sources.data_folder import STORED_NAMES
from tillroll.sources.runs import get_latest_run, new_run
from tillroll.sources.tables import Tables

log = logging.getLogger(__name__)

Checks = Mapping[str, Callable[[], DataFrame]]

RESULT_SCHEMA = "check_name string, outcome string, row_count bigint, error_text string"

# Default checks, used when the caller provides none. Receipts have no store_id yet, so
# missing_store fails on purpose to keep the gap visible until the exports include that column.
STANDARD_CHECKS = {
    "negative_prices": "SELECT * FROM receipt_items WHERE final_price < 0",
    "repeated_receipt_ids": "SELECT receipt_id FROM receipts GROUP BY ALL HAVING count(*) > 1",
    "missing_store": "SELECT * FROM receipts WHERE store_id IS NULL",
    "receipts_without_items": (
        "SELECT * FROM receipts"
        " ANTI JOIN (SELECT DISTINCT receipt_id FROM receipt_items) USING (receipt_id)"
    ),
    "points_on_rejected": (
        "SELECT * FROM receipts WHERE points_earned > 0 AND upper(status) = 'REJECTED'"
    ),
}


def run_checks(
    spark: SparkSession, checks: Checks, target: str | None = None
) -> DataFrame:
    """Evaluate every row and column of each check, recording failures without aborting the run.

    If ``target`` is set, the outcomes and each check's rows are written there as a new run that
    supersedes earlier runs. Use ``read_findings`` to read the rows back.
    """
    if target is None:
        return _evaluate_checks(spark, checks, _write_noop)
    with new_run(spark, target) as folder:
        outcomes_df = _evaluate_checks(spark, checks, partial(_write_rows, folder))
        outcomes_df.coalesce(1).write.parquet(f"{folder}/outcomes")
    return outcomes_df


def sql_checks(
    spark: SparkSession, tables: Tables, named_sql: Mapping[str, str]
) -> Checks:
    """Build checks from named Spark SQL queries, which may use short or stored table names."""
    return {
        name: partial(_run_check_query, spark, tables, query)
        for name, query in named_sql.items()
    }


def read_findings(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the rows of each check that did not fail in the latest run under ``target``."""
    folder = get_latest_run(spark, target)
    outcomes = spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/outcomes").collect()
    check_names = [row.check_name for row in outcomes if row.outcome != "failed"]
    return run_in_parallel(
        spark, lambda name: spark.read.parquet(_rows_folder(folder, name)), check_names
    )


def _evaluate_checks(
    spark: SparkSession, checks: Checks, write_fn: Callable[[str, DataFrame], None]
) -> DataFrame:
    def run_check(name: str) -> tuple:
        try:
            row_count = write_and_count(checks[name](), partial(write_fn, name))
        except Exception as error:
            reason = str(error).strip().partition("\n")[0] or type(error).__name__
            log.error("Check %s failed: %s", name, reason)
            return name, "failed", None, reason
        log.info("Check %s gave %d rows", name, row_count)
        return name, "has_rows" if row_count else "empty", row_count, None

    return create_small_dataframe(
        spark, list(run_in_parallel(spark, run_check, checks).values()), RESULT_SCHEMA
    )


def _run_check_query(spark: SparkSession, tables: Tables, text: str) -> DataFrame:
    """Run the SQL as a subquery, so that it is read-only and leaves session views unchanged.

    Only referenced tables are loaded, so a missing table does not fail unrelated checks.
    """
    tokens = set(re.findall(r"\w+", text.lower()))
    views = {
        alias: tables[name]
        for name, stored_name in STORED_NAMES.items()
        for alias in tokens & {name, stored_name}
    }
    query = f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)"
    if not views:
        return spark.sql(query)
    ctes = ", ".join(f"{alias} AS (SELECT * FROM {{{alias}}})" for alias in views)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} {escaped_query}", **views)


def _write_noop(_: str, rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


def _write_rows(folder: str, name: str, rows: DataFrame) -> None:
    """Write a check's rows, renaming duplicate columns and casting void ones as Parquet requires."""
    unique_names: list[str] = []
    for column in rows.columns:
        while column.lower() in map(str.lower, unique_names):
            column += "_"
        unique_names.append(column)
    rows = rows.toDF(*unique_names)
    typed_nulls = {
        column: lit(None).cast("string")
        for column, dtype in rows.dtypes
        if dtype == "void"
    }
    rows.withColumns(typed_nulls).write.parquet(_rows_folder(folder, name))


def _rows_folder(folder: str, name: str) -> str:
    """Build a check's output path from a slug and a hash, since its name can be any string."""
    slug = "_".join(re.findall("[A-Za-z0-9]+", name))[:64]
    return f"{folder}/rows/{slug}-{sha256(name.encode()).hexdigest()[:8]}"
