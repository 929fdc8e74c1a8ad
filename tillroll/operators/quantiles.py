"""Exact quantiles from histograms.

Spark's exact percentile collects all values of a group in one task's memory. This module instead
derives quantiles from the cumulative counts of a value histogram, using the columns
``below`` (rows with a lower value), ``count`` and ``total`` (rows in the group).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tillroll.functions.scalars import signed_log

# The values in one band differ by at most 0.1%, or by 0.001 near zero.
BANDS_PER_LOG_UNIT = 1000


def running_counts(histogram: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``below`` and ``total`` for low-cardinality values, such as day counts."""
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy(value))
    return histogram.withColumns(
        {"below": cumulative_count - col("count"), "total": F.sum("count").over(window)}
    )


def banded_running_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``below`` and ``total`` for values that may have high cardinality within a group.

    Running counts are computed in parallel within narrow value bands, then offset by the
    row count of all lower bands. Keys and values must not be null.
    """
    banded = histogram.withColumn(
        "_band", floor(signed_log(value) * BANDS_PER_LOG_UNIT)
    )
    band_keys = [*keys, "_band"]
    band_counts = banded.groupBy(band_keys).agg(F.sum("count").alias("count"))
    band_offsets = running_counts(band_counts, keys, "_band").select(
        *band_keys, col("below").alias("_shift"), "total"
    )
    return (
        running_counts(banded, band_keys, value)
        .drop("total")
        .join(band_offsets, band_keys)
        .withColumn("below", col("below") + col("_shift"))
        .drop("_band", "_shift")
    )


def percentile(value: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% of rows at or below."""
    return _min_where(value, _cumulative_count() * 100 >= col("total") * percent)


def median(value: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    upper_middle = _min_where(value, _cumulative_count() * 2 > col("total"))
    return (percentile(value, 50) + upper_middle) / 2


def _cumulative_count() -> Column:
    return col("below") + col("count")


def _min_where(value: str, condition: Column) -> Column:
    return F.min(when(condition, col(value)))
