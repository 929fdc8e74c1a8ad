"""Streaming ingestion of export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillroll.ingest import normalize
from tillroll.schema import ITEMS, RECEIPTS, USERS
from tillroll.streaming.outputs import AppendTable, UpsertTable
from tillroll.streaming.runtime import deduplicate_stream, start_stream


class ReceiptIngest:
    """Appends each receipt line exactly once to the header and item tables, or to quarantine."""

    def __init__(self, spark: SparkSession, target: str):
        self._progress = f"{target}/_progress"
        self.headers = AppendTable(
            spark, f"{target}/headers", f"line_no bigint, {RECEIPTS.ddl}"
        )
        self.items = AppendTable(
            spark, f"{target}/items", f"line_no bigint, pos int, {ITEMS.ddl}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{target}/quarantine",
            "line_no bigint, reason string, field string, line_text string",
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        parsed = normalize.parse_receipts(lines)
        return start_stream(parsed, self.apply_batch, self._progress, every=every)

    def apply_batch(self, parsed: DataFrame, batch_id: int) -> None:
        valid_lines = normalize.get_valid_lines(parsed)
        # Write headers last so readers never see a header without its items.
        self.quarantine.write(
            batch_id, normalize.get_rejected_lines({"receipts": parsed})
        )
        self.items.write(batch_id, normalize.receipt_items(valid_lines))
        self.headers.write(batch_id, valid_lines)

    def outcomes(self) -> DataFrame:
        """Return the outcome (loaded or rejected) and item count of each line processed so far."""
        loaded = self.headers.read().select(
            "line_no",
            lit("loaded").alias("outcome"),
            "receipt_id",
            "scanned_date",
            "total_spent",
        )
        rejected = self.quarantine.read().select(
            "line_no", lit("rejected").alias("outcome")
        )
        item_counts = (
            self.items.read().groupBy("line_no").agg(count("*").alias("item_rows"))
        )
        return (
            loaded.unionByName(rejected, allowMissingColumns=True)
            .join(item_counts, "line_no", "left")
            .fillna(0, "item_rows")
        )


class UserDedup:
    """Deduplicates users, appending the first valid record for each and ignoring later ones."""

    def __init__(self, spark: SparkSession, target: str):
        self._progress = f"{target}/_progress"
        self.users = AppendTable(spark, f"{target}/users", USERS.ddl)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        first_record = min_by(struct(*USERS.column_names), "line_no").alias("user")
        valid_lines = normalize.get_valid_lines(normalize.parse_users(lines))
        new_users = deduplicate_stream(valid_lines, ["user_id"], first_record).select(
            "user.*"
        )
        return start_stream(
            new_users, self.apply_batch, self._progress, "update", every
        )

    def apply_batch(self, new_users: DataFrame, batch_id: int) -> None:
        self.users.write(batch_id, new_users)


class ReceiptUpsert:
    """Upserts the latest header for each receipt, regardless of arrival order.

    Versions are ordered by ``modify_date``, with nulls treated as oldest. Ties go to the highest
    ``line_no``.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._progress = f"{target}/_progress"
        ddl = f"line_no bigint, {RECEIPTS.ddl}, version_count bigint"
        self.receipts = UpsertTable(spark, f"{target}/receipts", ddl, ["receipt_id"])

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        headers = normalize.extract_receipt_headers(
            normalize.get_valid_lines(normalize.parse_receipts(lines))
        )
        latest_header = max_by(
            struct(*headers.columns), struct("modify_date", "line_no")
        )
        upserts = (
            headers.dropna(subset="receipt_id")
            .groupBy("receipt_id")
            .agg(latest_header.alias("newest"), count("*").alias("version_count"))
            .select("newest.*", "version_count")
        )
        return start_stream(upserts, self.apply_batch, self._progress, "update", every)

    def apply_batch(self, upserts: DataFrame, batch_id: int) -> None:
        self.receipts.apply(batch_id, upserts)
