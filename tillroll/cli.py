"""CLI entry point: ``python -m tillroll COMMAND ...``. Exits with 1 if a job or check fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillroll.functions.scalars import format_money
from tillroll.plans import (
    erasure,
    history,
    incremental,
    marts,
    publish,
    recovery,
    refresh,
    report,
    validation,
)
from tillroll.quality import drift
from tillroll.quality.checks import run_checks, sql_checks
from tillroll.registry import all_queries
from tillroll.reports.purchases import normalize_keys
from tillroll.session import build_session
from tillroll.sources.catalog import CatalogDatabase
from tillroll.sources.exports import LINE_SCHEMA, SOURCES, Exports, read_json_lines
from tillroll.sources.jdbc import SqlDatabase
from tillroll.sources.runs import get_latest_run
from tillroll.sources.warehouse import MissingTableError, Warehouse
from tillroll.streaming.figures import DailyItemQuality
from tillroll.streaming.loading import ReceiptIngest, ReceiptUpsert, UserDedup
from tillroll.streaming.runtime import land_export, read_landing_stream
from tillroll.streaming.sessions import ScanSessions

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Self-explanatory errors, such as a missing path, that are logged without a traceback.
USER_FACING_ERRORS = (
    AnalysisException,
    MissingTableError,
    erasure.TargetInUseError,
    publish.AlteredRowsError,
    refresh.LoadRefusedError,
)

MERGES = {
    "users": incremental.upsert_users,
    "brands": incremental.sync_brands,
    "receipts": incremental.upsert_receipts,
    "new-receipts": incremental.append_new_receipts,
    "receipts-and-counts": marts.upsert_receipts_and_counts,
    "history": history.record_history,
}
STREAMS = {
    "ingest": ReceiptIngest,
    "users": UserDedup,
    "receipts": ReceiptUpsert,
    "item-quality": DailyItemQuality,
    "sessions": ScanSessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        return args.run(spark, args) or 0
    except USER_FACING_ERRORS as error:
        log.error("%s", str(error).partition("\n")[0])
        return 1


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of the four warehouse tables from three JSON-lines exports."""
    warehouse = Warehouse(spark, args.warehouse)
    run_refresh = refresh.strict_refresh if args.strict else refresh.full_refresh
    run_refresh(_get_exports(args), warehouse, args.on_bad_item)
    _show(
        refresh.load_summary(warehouse).withColumn(
            "amount", format_money(col("amount"))
        )
    )
    if args.url:
        publish_tables(spark, args)


def write_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the item quality checks and the six report queries, and write the results as text."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = (
        normalize_keys(warehouse.tables()) if args.fold_keys else warehouse.tables()
    )
    output_dir = args.out or report.report_folder(warehouse)
    report_df = report.check_and_report(tables, output_dir)
    run_dir = get_latest_run(spark, output_dir)
    is_quality_issue = col("question") == report.QUALITY_QUESTION
    log.info(
        "%d receipts have bad items; see %s/quality",
        report_df.filter(is_quality_issue).count(),
        run_dir,
    )
    log.info("The report is in %s/report", run_dir)
    for row in report.report_lines(
        report_df.filter(~is_quality_issue)
    ).toLocalIterator():
        print(row.line)


def run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the exports, then run the item quality checks and write the report."""
    load(spark, args)
    write_report(spark, args)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge three exports in one commit, write the report, and show the results that changed."""
    comparison_df = report.merge_and_report(
        _get_exports(args), Warehouse(spark, args.warehouse), args.out
    )
    has_changed = ~col("figure_before").eqNullSafe(col("figure_after"))
    _show(comparison_df.filter(has_changed).orderBy(desc("question"), "month", "label"))


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate that the tables have the expected columns and that the report queries run."""
    tables = Warehouse(spark, args.warehouse).tables(as_found=True)
    return _show_outcomes(validation.validate(spark, tables, args.out))


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run custom SQL checks on the warehouse."""
    tables = Warehouse(spark, args.warehouse).tables(as_found=True)
    return _show_outcomes(
        run_checks(spark, sql_checks(spark, tables, args.checks), args.out)
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge one export into the warehouse."""
    MERGES[args.kind](args.export, Warehouse(spark, args.warehouse))


def check_drift(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check a receipts export for data drift against the warehouse before merging it."""
    tables = Warehouse(spark, args.warehouse).tables()
    drift_df = drift.export_drift(tables, args.export, args.threshold)
    _show(drift_df)
    return 0 if drift_df.filter("drifted").isEmpty() else 1


def mend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and reload the recoverable quarantined lines."""
    outcomes_df = recovery.replay_quarantine(Warehouse(spark, args.warehouse))
    _show(outcomes_df.groupBy("source", "outcome").count().orderBy("source", "outcome"))


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a data directory with the listed users removed."""
    _show(
        erasure.erase_users(
            spark, args.data_dir, spark.read.text(args.user_ids), args.target
        )
    )


def list_stale(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories that are used only by older releases and can be deleted."""
    for stale_dir in Warehouse(spark, args.warehouse).stale_folders(args.keep_releases):
        print(stale_dir)


def build_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the purchase facts and the monthly brand counts."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.write_purchase_facts(warehouse.tables(), warehouse)
    marts.ensure_brand_counts(warehouse)


def publish_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the four tables to a SQL database and verify the copy."""
    database = SqlDatabase(args.url, args.properties, args.connections)
    publish.publish_to_database(Warehouse(spark, args.warehouse).tables(), database)


def register_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the four tables to a database in Spark's catalog."""
    database = CatalogDatabase(spark, args.database, args.location)
    publish.publish_to_catalog(
        Warehouse(spark, args.warehouse).tables(), database, args.buckets
    )
    _show(publish.data_dictionary(database).orderBy("table_name", "position"))


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON-lines export to a landing directory for streaming jobs to consume."""
    land_export(read_json_lines(spark, args.export), args.landing, args.number)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream export lines from a landing directory, resuming from the last checkpoint."""
    job = STREAMS[args.job](spark, args.target)
    lines = read_landing_stream(spark, args.landing, LINE_SCHEMA, args.max_files)
    job.start(lines, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries shown by the "list" command."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        _show(result_df)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )

    exports_parser = argparse.ArgumentParser(add_help=False)
    for source in SOURCES:
        exports_parser.add_argument(
            f"--{source}", required=True, help="a JSON-lines file or folder"
        )

    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--properties",
        type=_read_json_file,
        default={},
        help="a JSON file of connection properties",
    )
    jdbc_parser.add_argument(
        "--connections", type=int, default=8, help="how many at a time"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", help="where the results go, in a numbered folder for each run"
    )

    load_parser = argparse.ArgumentParser(
        add_help=False, parents=[exports_parser, jdbc_parser]
    )
    load_parser.add_argument(
        "--database", dest="url", help="a JDBC URL to load the tables into too"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse an export with any fault"
    )
    load_parser.add_argument(
        "--on-bad-item", choices=["truncate", "skip"], default="truncate"
    )

    report_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    report_parser.add_argument(
        "--fold-keys",
        action="store_true",
        help="ignore case and trailing spaces when matching",
    )

    parser = argparse.ArgumentParser(
        prog="tillroll", description="Receipt analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(run=handler)
        return command

    add_command("run", run_all, warehouse_parser, load_parser, report_parser)
    add_command("load", load, warehouse_parser, load_parser)
    add_command("report", write_report, warehouse_parser, report_parser)
    add_command("update", update, warehouse_parser, exports_parser, output_parser)
    add_command("validate", validate, warehouse_parser, output_parser)
    add_command("mend", mend, warehouse_parser)
    add_command("marts", build_marts, warehouse_parser)

    command = add_command("check", check, warehouse_parser, output_parser)
    command.add_argument(
        "checks", type=_read_json_file, help="a JSON file of names and SQL texts"
    )

    command = add_command("merge", merge, warehouse_parser)
    command.add_argument("kind", choices=MERGES)
    command.add_argument("export", help="a JSON-lines file or folder")

    command = add_command("drift", check_drift, warehouse_parser)
    command.add_argument("export", help="a JSON-lines file or folder")
    command.add_argument("--threshold", type=float, default=drift.MAX_DISTANCE)

    command = add_command("erase", erase)
    command.add_argument("data_dir")
    command.add_argument("user_ids", help="a text file or folder with one id to a line")
    command.add_argument("target", help="the data folder to write")

    command = add_command("stale", list_stale, warehouse_parser)
    command.add_argument("--keep-releases", type=int, default=1)

    command = add_command("publish", publish_tables, warehouse_parser, jdbc_parser)
    command.add_argument("url", help="a JDBC URL")

    command = add_command("catalog", register_tables, warehouse_parser)
    command.add_argument("database")
    command.add_argument("location", help="the folder for the database's files")
    command.add_argument(
        "--buckets", type=int, help="bucket receipts and items by receipt id"
    )

    command = add_command("land", land)
    command.add_argument("export", help="a JSON-lines file or folder")
    command.add_argument("landing")
    command.add_argument(
        "--number", type=int, required=True, help="its place among the exports"
    )

    command = add_command("stream", stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("landing", help='a folder that "land" fills')
    command.add_argument("target", help="the folder for the job's tables and progress")
    command.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or so'
    )
    command.add_argument("--max-files", type=int, help="the most files in one batch")

    command = add_command("query", query)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("data_dir", help="a data folder or a warehouse")
    command.add_argument("--out", help="a new folder for all rows, as Parquet")

    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser


def _get_exports(args: argparse.Namespace) -> Exports:
    return {source: getattr(args, source) for source in SOURCES}


def _read_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)


def _show_outcomes(outcomes_df: DataFrame) -> int:
    outcomes_df.show(outcomes_df.count(), truncate=80)
    return (
        0
        if outcomes_df.filter(
            col("outcome").isin(*validation.FAILING_OUTCOMES)
        ).isEmpty()
        else 1
    )
