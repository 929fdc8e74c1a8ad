"""Quality filters for documents that are too short, too repetitive or perplexity outliers.

Perplexity is computed per term (a run of letters and digits). Gibberish, markup and symbols add
log loss without adding terms, so they score far above typical text; templates and padding score
far below. Typical perplexity varies by language, so bounds are computed per language.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    percentile,
    struct,
)

from tillroll.llm.arrays import segment_sums
from tillroll.llm.batches import get_bytes_and_offsets, map_text_batches
from tillroll.llm.copies import compute_duplicate_weights
from tillroll.llm.corpus import hint_shuffle_join, select_texts, deduplicate_by_doc_id
from tillroll.llm.kneser_ney import LanguageModels, fit_language_models, log_losses
from tillroll.llm.words import hash_words, word_byte_mask, window_hashes
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# All non-ASCII characters are treated as letters.
_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)


def evaluate_quality(
    docs: DataFrame,
    models: LanguageModels | None = None,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 4.0,
    min_ratio: float = 1.25,
    max_ratio: float = 1.35,
) -> DataFrame:
    """Evaluate each document against the base rules and its language's perplexity bounds.

    Returns the ``compute_text_metrics`` columns plus ``base_failed``, ``perplexity``, ``lowest``,
    ``highest`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated n-grams. Other documents are kept if their
    perplexity is within the inclusive bounds. The bounds are set on entropy (log perplexity), which
    may differ from the language's median by a factor of ``(Q3 / Q1) ** iqr_multiplier``, capped at
    ``max_ratio`` but always at least ``min_ratio``.

    If ``models`` is omitted, models are fitted on ``docs``. Fitting and quartiles count each
    distinct text once and weight large near-duplicate groups by ``compute_duplicate_weights``, so
    duplicates cannot widen or shift the bounds. Every row is still scored.

    Null or empty text fails the base rules. A null language forms its own group, and a language
    whose documents all fail has no bounds. Rows are deduplicated with ``deduplicate_by_doc_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    docs = select_texts(deduplicate_by_doc_id(docs), col("lang"))
    duplicate_weights = compute_duplicate_weights(docs)
    weight = coalesce("weight", lit(1.0))

    def apply_duplicate_weights(df: DataFrame) -> DataFrame:
        return (
            df.join(duplicate_weights, "doc_id", "left")
            .withColumn("weight", weight)
            .filter("weight > 0")
        )

    models = models or fit_language_models(
        apply_duplicate_weights(docs), weight=col("weight")
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    scored = materialize(
        compute_text_metrics(docs)
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .join(log_losses(docs, models), "doc_id")
        .withColumn("entropy", col("log_loss") / (col("n_terms") + 1))
    ).withColumn("language", struct("lang"))
    base_passed = apply_duplicate_weights(scored.filter(~col("base_failed")))
    bounds = materialize(
        _perplexity_bounds(base_passed, iqr_multiplier, min_ratio, max_ratio)
    )
    within_bounds = col("entropy").between(col("least"), col("most"))
    return join_dimension(
        scored, bounds, "language", "left", spread_by="doc_id"
    ).select(
        *scored.drop("language", "log_loss", "entropy").columns,
        exp("entropy").alias("perplexity"),
        exp("least").alias("lowest"),
        exp("most").alias("highest"),
        (~col("base_failed") & within_bounds).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, **quality_options) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    passed = evaluate_quality(docs, **quality_options).filter("kept")
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        hint_shuffle_join(passed), docs["doc_id"] == passed["doc_id"], "left_semi"
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang`` and the following counts for each row (0 for null text):

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_terms``: runs of letters and digits;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> list:
        data, offsets = get_bytes_and_offsets(batch["text"])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        words = hash_words(batch["text"])
        ngrams_by_doc = np.split(
            window_hashes(words.hashes, REPEAT_WINDOW), words.offsets[1:-1]
        )
        is_char_start = data & 0xC0 != 0x80
        return [
            batch["doc_id"],
            batch["lang"],
            np.diff(words.offsets),
            segment_sums(word_byte_mask(data) & is_char_start, offsets),
            _count_runs(_IS_TERM_BYTE[data], offsets),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            [
                _count_words_in_repeats(ngrams[: 1 - REPEAT_WINDOW])
                for ngrams in ngrams_by_doc
            ],
        ]

    schema = (
        "doc_id long, lang string, n_words long, word_chars long, n_terms long, n_symbols long,"
        " n_dup_lines long, n_repeat_words long"
    )
    return map_text_batches(
        select_texts(docs, col("lang").cast("string").alias("lang")),
        compute_batch_metrics,
        schema,
    )


def _count_runs(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prev_mask = np.append(False, mask)
    prev_mask[offsets] = False
    return segment_sums(mask & ~prev_mask[:-1], offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeats(ngrams: np.ndarray) -> int:
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(
        repeated.take(repeated.searchsorted(ngrams), mode="clip") == ngrams
    )
    return REPEAT_WINDOW + int(
        np.minimum(starts[1:] - starts[:-1], REPEAT_WINDOW).sum()
    )


def _perplexity_bounds(
    scored: DataFrame, iqr_multiplier: float, min_ratio: float, max_ratio: float
) -> DataFrame:
    # Rounding leaves a few thousand distinct values, so exact quartiles need little memory.
    log_entropy = F.round(log("entropy"), 3)
    near_duplicate_medians = (
        scored.filter("weight < 1").groupBy("language").agg(median(log_entropy))
    )
    log_entropies = (
        scored.filter("weight = 1")
        .select("language", log_entropy.alias("level"))
        .union(near_duplicate_medians)
    )
    quartiles = percentile("level", [0.25, 0.5, 0.75])
    margin = least(
        iqr_multiplier * (quartiles[2] - quartiles[0]), lit(math.log(max_ratio))
    )
    margin = greatest(margin, lit(math.log(min_ratio)))
    return log_entropies.groupBy("language").agg(
        exp(quartiles[1] - margin).alias("least"),
        exp(quartiles[1] + margin).alias("most"),
    )
