"""Scalar column expressions that must be consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    log1p,
    lower,
    md5,
    month,
    rtrim,
    signum,
    substring_index,
    trim,
    upper,
    when,
    year,
)

from tillroll.schema import NOT_FOUND_MARKER, SCAN_MONTH, UNDATED_PARTITION

MS_PER_DAY = 86_400_000

# Epoch milliseconds at the start of the year 1 and at the end of the year 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone.

    Returns null for 0 (the app's sentinel for "never") and for values outside the years 1 to 9999.
    """
    utc_date = date_from_unix_date(floor(epoch_ms / MS_PER_DAY).cast("int"))
    return when(
        epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS) & (epoch_ms != 0), utc_date
    )


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, avoiding the time zone conversion in ``date_format``."""
    return substring_index(col(date_col).cast("string"), "-", 2)


def scan_month() -> Column:
    """Return the scan month used to partition receipts and their items in the warehouse."""
    return coalesce(month_label("scanned_date"), lit(UNDATED_PARTITION)).alias(
        SCAN_MONTH
    )


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(date_col) * 12 + month(date_col) - 1


def line_amount() -> Column:
    """Return the amount paid for a line item, or null if its price or quantity is null."""
    return col("final_price") * col("quantity_purchased")


def to_cents(dollars: Column) -> Column:
    """Convert to whole cents, rounding half away from zero, so comparisons ignore float error."""
    return F.round(dollars * 100)


def signed_log(value: Column | str) -> Column:
    """Apply an order-preserving log transform that also handles zero and negative values."""
    return signum(value) * log1p(F.abs(value))


def format_money(dollars: Column) -> Column:
    """Format a dollar amount, e.g. ``$1234.50``. Nulls are preserved."""
    return when(dollars.isNotNull(), format_string("$%.2f", dollars))


def format_count(count: Column, unit: str) -> Column:
    """Format a count with its unit, e.g. ``12 receipts``. Nulls are preserved."""
    return concat(count.cast("string"), lit(f" {unit}"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def has_text(column: str) -> Column:
    """Check that a column is neither null nor empty. Whitespace counts as text."""
    return col(column).isNotNull() & (col(column) != "")


def non_null_equal(left: str, right: str) -> Column:
    """Compare two columns for equality, returning false if either is null."""
    return coalesce(col(left) == col(right), lit(False))


def collation_key(text: Column | str) -> Column:
    """Normalize text to emulate a database collation that ignores case and trailing spaces."""
    return lower(rtrim(text))


def normalize_description(description: Column | str) -> Column:
    """Trim and uppercase an item description."""
    return upper(trim(description))


def is_product_description(description: Column) -> Column:
    """Check that a description is neither empty nor the not-found placeholder."""
    return ~description.isin("", NOT_FOUND_MARKER)


def item_id(receipt_id: Column | str, position: Column | str) -> Column:
    """Build a deterministic surrogate key from an item's receipt id and position."""
    return md5(concat_ws(":", position, receipt_id))
