"""Sessionize scans per user, allowing late-arriving scans to merge existing sessions.

Without a watermark, Spark's session window rewrites every session in every batch and sorts all
scans of a user in one task. This job instead buckets time into slots the size of the session gap.
Scans in one slot always belong to the same session, so only each user's slots are sorted,
regardless of scan volume. A batch recomputes only the sessions within one gap of its scans and
reads only their week partitions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.json_values import (
    get_variant_field,
    integer_or_null,
    string_or_null,
)
from tillroll.functions.scalars import MAX_EPOCH_MS, MS_PER_DAY
from tillroll.ingest.documents import build_object_schema, parse_documents
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates
from tillroll.streaming.outputs import AppendTable, UpsertTable
from tillroll.streaming.runtime import start_stream

SESSION_GAP_MS = 30 * 60 * 1000
WEEK_MS = 7 * MS_PER_DAY

# Non-contiguous weeks are merged into at most this many time ranges to keep the predicate small.
MAX_RANGES = 16


class ScanSessions:
    """Maintains a table of sessions, including open ones, split on inactivity over ``gap_ms``."""

    def __init__(self, spark: SparkSession, target: str, gap_ms: int = SESSION_GAP_MS):
        self._progress = f"{target}/_progress"
        self._gap_ms = gap_ms
        self._scans = AppendTable(
            spark,
            f"{target}/scans",
            "user_id string, receipt_id string, slot bigint, start_ms bigint, end_ms bigint,"
            " week bigint",
            split_by="week",
        )
        self.sessions = UpsertTable(
            spark,
            f"{target}/sessions",
            "user_id string, start_ms bigint, end_ms bigint, receipt_count bigint",
            ["user_id", "start_ms", "end_ms"],
        )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            extract_scans(lines),
            self.apply_batch,
            self._progress,
            every=trigger_interval,
        )

    def apply_batch(self, scans: DataFrame, batch_id: int) -> None:
        slot = expr(f"scan_ms div {self._gap_ms}").alias("slot")
        time_bounds = [
            F.min("scan_ms").alias("start_ms"),
            F.max("scan_ms").alias("end_ms"),
        ]
        receipt_slots = scans.groupBy("user_id", "receipt_id", slot).agg(*time_bounds)
        self._scans.write(batch_id, receipt_slots.withColumn("week", self._week()))

        batch_slots = scans.groupBy("user_id", slot).agg(*time_bounds)
        with Intermediates() as scratch:
            affected_sessions = scratch.table(
                self._within_reach(self.sessions.read(batch_id - 1), batch_slots)
            )
            slots = self._slots_of(affected_sessions, margin=0).select(
                "user_id", "slot"
            )
            slots = scratch.table(
                slots.union(batch_slots.select("user_id", "slot")).distinct()
            )
            candidate_scans = self._scans.read().filter(
                col("week").isin(self._weeks_of(slots))
            )
            affected_scans = join_dimension(
                candidate_scans,
                slots,
                slots.columns,
                "left_semi",
                spread_by="receipt_id",
            )
            self.sessions.apply(
                batch_id,
                _sessionize(affected_scans, self._gap_ms),
                removals=affected_sessions,
            )

    def _within_reach(self, sessions: DataFrame, batch_slots: DataFrame) -> DataFrame:
        """Return sessions with a new scan inside their bounds or within one gap of either end."""
        gap_ms = self._gap_ms
        overlap_predicates = (
            (col("end_ms") >= first_week * WEEK_MS - gap_ms)
            & (col("start_ms") <= (last_week + 1) * WEEK_MS + 2 * gap_ms)
            for first_week, last_week in _compute_covering_ranges(
                self._weeks_of(batch_slots)
            )
        )
        candidate_sessions = sessions.filter(
            reduce(or_, overlap_predicates, lit(False))
        )
        return (
            self._slots_of(candidate_sessions, margin=1)
            .join(
                batch_slots.toDF("user_id", "slot", "first_ms", "last_ms"),
                ["user_id", "slot"],
            )
            .filter(f"last_ms >= start_ms - {gap_ms} AND first_ms <= end_ms + {gap_ms}")
            .select(sessions.columns)
            .distinct()
        )

    def _slots_of(self, sessions: DataFrame, margin: int) -> DataFrame:
        first_slot, last_slot = (
            expr(f"{col_name} div {self._gap_ms}")
            for col_name in ("start_ms", "end_ms")
        )
        return sessions.withColumn(
            "slot", explode(sequence(first_slot - margin, last_slot + margin))
        )

    def _week(self) -> Column:
        return expr(f"slot * {self._gap_ms} div {WEEK_MS}")

    def _weeks_of(self, slots: DataFrame) -> list[int]:
        """Return the sorted distinct weeks. Safe to collect: the date range bounds their count."""
        return sorted(
            week for (week,) in slots.select(self._week()).distinct().collect()
        )


def extract_scans(lines: DataFrame) -> DataFrame:
    """Extract scans with a receipt ID, user ID and valid scan time, ignoring all other fields."""
    document = col("document")
    return (
        parse_documents(lines, build_object_schema("_id", "userId", "dateScanned"))
        .select(
            string_or_null(document["userId"]).alias("user_id"),
            string_or_null(get_variant_field(document["_id"], "$oid")).alias(
                "receipt_id"
            ),
            integer_or_null(get_variant_field(document["dateScanned"], "$date")).alias(
                "scan_ms"
            ),
        )
        .dropna()
        .filter(col("scan_ms").between(1, MAX_EPOCH_MS))
    )


def _compute_covering_ranges(weeks: list[int]) -> list[tuple[int, int]]:
    """Return ``(first, last)`` ranges covering the sorted weeks, split at the largest gaps."""
    gaps = [
        (prev_week, next_week)
        for prev_week, next_week in zip(weeks, weeks[1:])
        if next_week > prev_week + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    boundaries = sorted(
        [*weeks[:1], *(week for gap in largest_gaps for week in gap), *weeks[-1:]]
    )
    return list(zip(boundaries[::2], boundaries[1::2]))


def _sessionize(scans: DataFrame, gap_ms: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("slot")
    inactivity_ms = col("start_ms") - lag("end_ms").over(user_window)
    session_start = when(
        inactivity_ms.isNull() | (inactivity_ms > gap_ms), col("start_ms")
    )
    slots = (
        scans.groupBy("user_id", "slot")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
        .select(
            "user_id", "slot", F.max(session_start).over(user_window).alias("start_ms")
        )
    )
    return (
        join_dimension(
            scans.drop("start_ms"), slots, ["user_id", "slot"], spread_by="receipt_id"
        )
        .groupBy("user_id", "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            count_distinct("receipt_id").alias("receipt_count"),
        )
    )
