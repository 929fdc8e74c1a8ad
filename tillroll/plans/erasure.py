"""Erase users and their receipts, items and raw lines by writing a filtered copy of a data folder.

Erased rows are never written to the target, so they cannot survive in an older file there. The
target replaces the source folder, which the owner then decommissions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
)

from tillroll.operators.joins import join_dimension
from tillroll.session import run_in_parallel, create_small_dataframe
from tillroll.sources import files
from tillroll.sources.data_folder import read_tables, get_table_path
from tillroll.sources.exports import read_archived_lines
from tillroll.sources.runs import has_completed_run, new_run
from tillroll.sources.scratch import Intermediates

# These tables hold no personal data.
CATALOG_TABLES = ("brands", "raw_brands")

ERASURE_LOG = "_erasures"
ERASURE_LOG_SCHEMA = (
    "table_name string, rows_before bigint, erased_rows bigint, rows_after bigint"
)


class TargetInUseError(Exception):
    """Raised when the target already contains rows that must be erased."""


def erase_users(
    spark: SparkSession, data_dir: str, user_ids: DataFrame, target: str
) -> DataFrame:
    """Write the five tables with personal data to ``target``, excluding the users in ``user_ids``.

    A raw line is dropped if it contains a listed user's id, or one of their receipt ids, in double
    quotes, whether or not it is valid JSON. Row counts are returned and logged under ``_erasures``.
    The brand catalog is copied if present, so that loads and reports can run on the target.

    Rerunning after an interruption writes the missing tables. Rerunning on a completed target
    verifies that nothing is left to erase. To erase more users, use that target as the source and
    write to a new one.
    """
    tables = read_tables(spark, data_dir)
    is_rerun = has_completed_run(spark, f"{target}/{ERASURE_LOG}")
    with Intermediates() as scratch:
        users = scratch.table(user_ids.toDF("user_id").dropna().distinct())
        user_receipts = join_dimension(
            tables.receipts, users, "user_id", "left_semi", spread_by="receipt_id"
        )
        receipt_ids = scratch.table(user_receipts.select("receipt_id"))
        line_filter = _raw_line_filter(
            scratch.table(users.union(receipt_ids).toDF("quoted").distinct())
        )
        plans = {
            "app_users": (tables.users, partial(_drop_rows_by_id, users)),
            "receipts": (tables.receipts, partial(_drop_rows_by_id, users)),
            "receipt_items": (tables.items, partial(_drop_rows_by_id, receipt_ids)),
            "raw_users": (read_archived_lines(spark, data_dir, "users"), line_filter),
            "raw_receipts": (
                read_archived_lines(spark, data_dir, "receipts"),
                line_filter,
            ),
        }

        def erase_from_table(name: str) -> tuple:
            (rows, apply_filter), path = plans[name], get_table_path(target, name)
            already_exists = files.exists(spark, path)
            files.write_once(apply_filter(rows), path)
            stored = spark.read.schema(rows.schema).parquet(path)
            count_after = stored.count()
            if already_exists and apply_filter(stored).count() != count_after:
                raise TargetInUseError(
                    f"{path} holds listed users; erase into a new target"
                )
            count_before = count_after if is_rerun else rows.count()
            return name, count_before, count_before - count_after, count_after

        counts = create_small_dataframe(
            spark,
            list(run_in_parallel(spark, erase_from_table, plans).values()),
            ERASURE_LOG_SCHEMA,
        )
    for name in CATALOG_TABLES:
        if files.exists(spark, source := get_table_path(data_dir, name)):
            files.write_once(spark.read.parquet(source), get_table_path(target, name))
    with new_run(spark, f"{target}/{ERASURE_LOG}") as folder:
        counts.coalesce(1).write.json(f"{folder}/counts")
    return counts


def _drop_rows_by_id(ids: DataFrame, rows: DataFrame) -> DataFrame:
    filtered = join_dimension(
        rows, ids, ids.columns, "left_anti", spread_by=rows.columns[0]
    )
    return filtered.select(rows.columns)


def _raw_line_filter(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops raw lines containing any of ``ids`` in double quotes.

    Quoted substrings are matched with a join, so the id list can be of any size.
    """
    id_length = length("quoted")
    quote_count = regexp_count("quoted", lit('"'))
    id_stats = ids.agg(
        F.min(id_length), F.max(id_length), collect_set(quote_count)
    ).first()
    min_length, max_length, quote_counts = id_stats
    # An id with embedded quotes spans one extra quote-delimited segment per quote.
    patterns = [
        f'"(?=([^"]*+(?:"[^"]*+){{{count}}})")' for count in quote_counts or [0]
    ]
    quoted_strings = concat(
        *(regexp_extract_all("line_text", lit(p)) for p in patterns)
    )
    candidate_ids = F.filter(
        quoted_strings, lambda text: length(text).between(min_length, max_length)
    )

    def drop_matching_lines(lines: DataFrame) -> DataFrame:
        candidates = lines.select(
            "line_no", explode(array_distinct(candidate_ids)).alias("quoted")
        )
        matched = join_dimension(
            candidates, ids, "quoted", "left_semi", spread_by="line_no"
        )
        return lines.join(matched.select("line_no").distinct(), "line_no", "left_anti")

    return drop_matching_lines
