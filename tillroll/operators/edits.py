"""Fuzzy join for strings with an edit distance of 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    substr,
    when,
)


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return pairs at edit distance 1 from two single-column DataFrames of distinct strings.

    Such strings are equal after deleting the same position from both, or one character from the
    longer. Joining on deletion variants therefore needs no further distance check. The fan-out
    per string and position is bounded by the alphabet size.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    max_length = right.select(F.max(length(right_col)) + 1).scalar()
    return (
        _deletion_variants(
            left.filter(length(left_col) <= max_length), longer=-1, shorter=-2
        )
        .join(_deletion_variants(right, longer=-2, shorter=-1), ["edit", "remainder"])
        .filter(col(left_col) != col(right_col))
        .select(left_col, right_col)
        .distinct()
    )


def _deletion_variants(df: DataFrame, longer: int, shorter: int) -> DataFrame:
    """Generate deletion variants. ``edit`` is a substitution position or a longer/shorter tag."""
    text = col(df.columns[0])
    position = col("place")
    edits = when(position == 0, array(lit(shorter))).otherwise(
        array(position, lit(longer))
    )
    return df.withColumn("place", explode(sequence(lit(0), length(text)))).select(
        text,
        _delete_char_at(text, position).alias("remainder"),
        explode(edits).alias("edit"),
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. Position 0 leaves the string unchanged."""
    return concat(F.left(text, position - 1), substr(text, position + 1))
