"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
import re
import string
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_tuples
from tillroll.definitions import load_sql_definition
from tillroll.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "size",
        "lines",
        "keep",
        "document",
        "position",
        "kept",
        "digest",
        "language",
    ),
    *("start", "count", "spans", "tree", "n_words", "target", "component_id", "_range"),
)

# Disable AQE partition coalescing so that small shuffles still exercise partition boundaries.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    " Two\tWORDS ",
    "É é İ ß no break \x00 nul \x1c",
    "😀😀 ▁ ▁▁x 漢字 é <s> <|endoftext|> it's",
    "##x ## # a.b,c!",
]

_SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "en",
    "és",
    "ö",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows. Omitted fields are null."""
    return create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def make_messy_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with added duplicates, a null id and conflicting column names."""
    rows = list(rows)
    null_text_duplicates = [(row[0], None, *row[2:]) for row in rows[-2:]]
    docs = documents(
        spark,
        [*reversed(rows), *rows[-3:], *null_text_duplicates, (None, *rows[-1][1:])],
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def assign_sparse_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by ascending, widely spaced ids, starting below zero."""
    return {(index - 3) * 10**15 + 7: text for index, text in enumerate(texts)}


def load_sample_texts(data_dir: str) -> Mapping[int, str | None]:
    return dict(
        collect_tuples(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def run_reference_query(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return collect_tuples(
            connection.sql(load_sql_definition(name)).to_arrow_table()
        )
