"""Removing lines that many documents share, such as menus and footers, with built-in functions.

Only hashes and positions of lines are shuffled. The decision comes back as a run-length coded
bitmap of the lines that each document keeps, to be stored or applied to the texts.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    length,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from tillroll.llm.corpus import (
    WHITE_SPACE,
    hint_shuffle_join,
    let,
    pack_documents,
    select_texts,
    deduplicate_by_doc_id,
)
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize


def compute_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, *, keep_first: bool
) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, keep)``; ``keep`` lists ``(start, length)`` runs of lines.

    Lines end at ``\\n`` and are compared without the white space at their ends and with A-Z
    lower-cased. A line found in at least ``min_documents`` documents goes from all of them; with
    ``keep_first``, its first occurrence by document and position stays. Blank lines always stay,
    and a null or empty text is one blank line. Rows count as in ``unique_documents``; other columns
    are ignored, and an empty table gives no rows.
    """
    split = select_texts(deduplicate_by_doc_id(docs)).select(
        "doc_id", F.split("text", "\n").alias("lines")
    )
    numbered = split.withColumn("n_lines", size("lines")).select(
        "doc_id", "n_lines", posexplode("lines").alias("position", "line")
    )
    with Intermediates() as scratch:
        lines = scratch.table(
            numbered.withColumn("key", _line_hash(col("line"))).drop("line")
        )
        keyed = lines.filter(col("key").isNotNull()).drop("n_lines")
        shared = scratch.table(
            _first_occurrences(keyed).filter(col("n_docs") >= min_documents)
        )
        dropped = join_dimension(keyed, shared, "key", spread_by="doc_id")
        if keep_first:
            dropped = dropped.filter(
                "doc_id != first_doc_id OR position != first_position"
            )
        gaps = dropped.groupBy("doc_id").agg(
            sort_array(collect_list("position")).alias("gaps")
        )
        documents = lines.filter("position = 0").join(gaps, "doc_id", "left")
        return materialize(
            documents.withColumn("gaps", coalesce("gaps", array())).select(
                "doc_id",
                col("n_lines").cast("long"),
                size("gaps").cast("long").alias("n_dropped"),
                _runs_between(col("gaps"), col("n_lines")).alias("keep"),
            )
        )


def apply_keep_bitmap(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, joined by ``\\n``."""
    positions = flatten(
        transform(keep, lambda run: sequence(run.start, run.start + run.length - 1))
    )
    return let(
        F.split(text, "\n"),
        lambda lines: array_join(transform(positions, lambda at: lines[at]), "\n"),
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, *, keep_first: bool
) -> DataFrame:
    """``docs`` with ``keep_bitmaps`` applied. A null text stays null."""
    bitmaps = compute_keep_bitmaps(docs, min_documents, keep_first=keep_first).filter(
        "n_dropped > 0"
    )
    text = col("document.text")
    shortened = when(col("keep").isNull(), text).otherwise(
        apply_keep_bitmap(text, col("keep"))
    )
    return (
        pack_documents(deduplicate_by_doc_id(docs))
        .join(hint_shuffle_join(bitmaps), "doc_id", "left")
        .select(col("document").withField("text", shortened).alias("document"))
        .select("document.*")
    )


def _line_hash(line: Column) -> Column:
    """128 bits, so that no two lines of any corpus collide by chance; null for a blank line."""
    stripped = btrim(line, lit(WHITE_SPACE))
    # On ASCII lines the much faster ``lower`` changes the same letters.
    folded = when(length(line) == octet_length(line), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )
    return when(stripped != "", unhex(md5(folded)))


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Each key's number of documents and its first place.

    Ranges are cut by key and document, so a line that is everywhere spans many tasks. A task
    streams through its sorted range and passes on one row per key.
    """
    in_order = lines.repartitionByRange("key", "doc_id").sortWithinPartitions(
        "key", "doc_id", "position"
    )
    earlier = lag("position").over(
        Window.partitionBy("key", "doc_id").orderBy("position")
    )
    first_in_document = in_order.withColumn("earlier", earlier).filter(
        col("earlier").isNull()
    )
    return first_in_document.groupBy("key").agg(
        count("*").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
        min_by("position", "doc_id").alias("first_position"),
    )


def _runs_between(gaps: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(gaps, -1),
        array_append(gaps, n_lines),
        lambda gap, end: struct(
            (gap + 1).alias("start"), (end - gap - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
