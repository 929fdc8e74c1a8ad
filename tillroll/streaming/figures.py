"""Report metrics updated incrementally from each micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.scalars import month_label, sum_or_zero
from tillroll.ingest import normalize
from tillroll.reports import brands
from tillroll.reports.purchases import aggregate_units_per_receipt, join_catalog
from tillroll.reports.statuses import filter_by_status
from tillroll.schema import NOT_FOUND_MARKER
from tillroll.sources.catalog import get_or_create_bucketed_copy
from tillroll.sources.tables import Tables
from tillroll.streaming.outputs import AppendTable, SnapshotTable
from tillroll.streaming.runtime import (
    deduplicate_stream,
    read_landing_stream,
    start_stream,
)

MAX_MISSING_RATIO = 0.1

RECEIPTS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
# Batches with at most this many receipt IDs inline them in an IN filter to enable bucket pruning.
MAX_INLINED_RECEIPT_IDS = 200


class SpendByStatus:
    """Aggregates receipt count, spend and units by scan date and review status from two streams.

    Items can arrive before or after their receipt, so this uses a stateful stream-stream join.
    An upstream query pre-aggregates each batch of items by receipt, so the join stores and
    shuffles one row per receipt per batch, regardless of the number of items.
    """

    GROUPS = ("scanned_date", "status")

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._progress = f"{target}/_progress"
        self._units = AppendTable(
            spark, f"{target}/units", "receipt_id string, units bigint"
        )
        self._sums = SnapshotTable(
            spark,
            f"{target}/sums",
            "scanned_date date, status string,"
            " receipts bigint, totals bigint, spend double, units bigint",
        )

    def start_items(self, items: DataFrame, every: str | None = None) -> StreamingQuery:
        def write_receipt_units(batch_df: DataFrame, batch_id: int) -> None:
            self._units.write(batch_id, aggregate_units_per_receipt(batch_df).dropna())

        quantities = items.select("receipt_id", "quantity_purchased")
        return start_stream(
            quantities, write_receipt_units, f"{self._progress}/items", every=every
        )

    def start(self, receipts: DataFrame, every: str | None = None) -> StreamingQuery:
        reviewed = filter_by_status(receipts).select(
            "receipt_id", *self.GROUPS, "total_spent"
        )
        header_metrics = reviewed.select(
            *self.GROUPS,
            lit(1).alias("receipts"),
            isnotnull("total_spent").cast("int").alias("totals"),
            col("total_spent").alias("spend"),
        )
        units = read_landing_stream(self._spark, self._units.path, self._units.ddl)
        item_metrics = reviewed.join(units, "receipt_id").select(*self.GROUPS, "units")
        increments = header_metrics.unionByName(item_metrics, allowMissingColumns=True)
        return start_stream(
            increments, self.apply_batch, f"{self._progress}/receipts", every=every
        )

    def apply_batch(self, increments: DataFrame, batch_id: int) -> None:
        self._sums.add(batch_id, increments, self.GROUPS)

    def figures(self) -> DataFrame:
        return self._sums.read().select(
            *self.GROUPS,
            col("receipts").alias("receipt_count"),
            try_divide("spend", "totals").alias("avg_spend"),
            coalesce("units", lit(0)).alias("total_items"),
        )


class MonthlyBrandRanking:
    """Ranks brands by month from an item stream joined to static receipt and brand tables.

    A receipt counts once per brand, in the batch containing its first item of that brand. The
    receipt-to-month lookup is written once as a bucketed table, and each batch is joined to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        tables: Tables,
        max_rank: int = brands.RANKED_BRANDS,
    ):
        self._progress = f"{target}/_progress"
        self._tables = tables
        self._max_rank = max_rank
        months = tables.receipts.select(
            "receipt_id", month_label("purchase_date").alias("month")
        )
        num_buckets = max(MIN_BUCKETS, months.count() // RECEIPTS_PER_BUCKET)
        self._months = get_or_create_bucketed_copy(
            months, f"{target}/months", num_buckets
        )
        self._counts = SnapshotTable(
            spark, f"{target}/counts", "name string, month string, receipt_count bigint"
        )
        self.ranking = SnapshotTable(
            spark,
            f"{target}/ranking",
            "brand_name string, month string, receipt_count bigint, brand_rank int",
        )

    def start(self, items: DataFrame, every: str | None = None) -> StreamingQuery:
        brand_items = join_catalog(
            items, self._tables.brands.select("barcode", "name").distinct()
        )
        first_purchases = deduplicate_stream(brand_items, ["receipt_id", "name"])
        return start_stream(
            first_purchases, self.apply_batch, self._progress, "update", every
        )

    def with_months(self, purchases: DataFrame) -> DataFrame:
        months = self._months
        id_rows = (
            purchases.select("receipt_id").distinct().take(MAX_INLINED_RECEIPT_IDS + 1)
        )
        if len(id_rows) <= MAX_INLINED_RECEIPT_IDS:
            months = months.filter(
                col("receipt_id").isin([row.receipt_id for row in id_rows])
            )
        return purchases.join(months, "receipt_id")

    def apply_batch(self, first_purchases: DataFrame, batch_id: int) -> None:
        increments = self.with_months(first_purchases).select(
            "name", "month", lit(1).alias("receipt_count")
        )
        self._counts.add(batch_id, increments, ["name", "month"])
        top_brands = brands.select_monthly_top_brands(
            self._counts.read(batch_id), self._max_rank
        )
        self.ranking.write(batch_id, top_brands)


class DailyItemQuality:
    """Counts missing barcodes and not-found items by scan date. Late data updates earlier dates."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        max_missing_share: float = MAX_MISSING_RATIO,
    ):
        self._progress = f"{target}/_progress"
        self._max_missing_share = max_missing_share
        self.days = SnapshotTable(
            spark,
            f"{target}/days",
            "scanned_date date, receipt_lines bigint, item_rows bigint,"
            " missing_barcodes bigint, not_found_items bigint, alert boolean",
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        def count_items(predicate) -> Column:
            return sum_or_zero(array_size(F.filter("items", predicate)))

        metrics = (
            normalize.get_valid_lines(normalize.parse_receipts(lines))
            .select(
                "scanned_date",
                normalize.truncate_at_first_bad_item(col("listed_items")).alias(
                    "items"
                ),
            )
            .groupBy("scanned_date")
            .agg(
                count("*").alias("receipt_lines"),
                sum_or_zero(array_size("items")).alias("item_rows"),
                count_items(_is_barcode_missing).alias("missing_barcodes"),
                count_items(_is_item_not_found).alias("not_found_items"),
            )
        )
        return start_stream(
            metrics, self.apply_batch, self._progress, "complete", every
        )

    def apply_batch(self, metrics: DataFrame, batch_id: int) -> None:
        missing_share = coalesce(try_divide("missing_barcodes", "item_rows"), lit(0))
        self.days.write(
            batch_id,
            metrics.withColumn("alert", missing_share > self._max_missing_share),
        )


def _is_barcode_missing(item: Column) -> Column:
    return item["barcode"].isNull() | (item["barcode"] == "")


def _is_item_not_found(item: Column) -> Column:
    return item["description"] == NOT_FOUND_MARKER
