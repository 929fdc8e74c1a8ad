"""Document and word definitions, and column expressions shared by all operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    struct,
    transform,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is kept. The
    duplicate check reads only IDs; texts are shuffled only if duplicates exist.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    precedence = struct("document.text", md5(col("document").cast("string")))
    deduplicated = (
        pack_documents(docs)
        .groupBy("doc_id")
        .agg(max_by("document", precedence).alias("document"))
    )
    return deduplicated.select("document.*")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id`` as a long, ``text`` with null as empty, and ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_columns,
    )


def select_utf8_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Apply ``select_texts`` and replace invalid UTF-8 with U+FFFD for character-level operators."""
    return select_texts(docs, *extra_columns).withColumn(
        "text", make_valid_utf8("text")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full row as a ``document`` struct to avoid column name collisions."""
    return docs.select("doc_id", struct("*").alias("document"))


def hint_shuffle_join(results: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a per-document table that will be joined with the texts.

    The table grows with the corpus, and the optimizer underestimates the size of arrays and
    compressed IDs, so it must not be broadcast. A hash join avoids sorting the much larger texts.
    """
    return results.hint("shuffle_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
