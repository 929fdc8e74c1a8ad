"""Queries that run the operators with production parameters on a data directory's ``documents``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from tillroll.llm.corpus import (
    hint_shuffle_join,
    read_documents,
    select_texts,
    resolve_tokenizer_path,
    deduplicate_by_doc_id,
)
from tillroll.llm.curriculum import plan_curriculum, ramp_from_uniform
from tillroll.llm.jaccard_join import cluster_similar_documents
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import compute_keep_bitmaps, apply_keep_bitmap
from tillroll.llm.merge_dropout import encode_with_dropout
from tillroll.llm.quality import evaluate_quality
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.token_counts import count_tokens, read_vocabulary
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.sources.scratch import create_temporary_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy word-piece tokenization."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that match a known license text or contain a license notice line."""
    return scan_licenses(read_documents(spark, data_dir))


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = output_dir or create_temporary_folder(spark).path
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path,
        END_ID,
        by_word=True,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and its language's perplexity bounds."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lang", "perplexity", "lowest", "highest"),
    )


def dropout_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with 10% BPE dropout and report whether it decodes losslessly."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_with_dropout(read_documents(spark, data_dir), model_path)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_similar_documents(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def tiered_schedule() -> Column:
    """Return source weights that start uniform and average 1, 2, 3, 1, ... in source name order."""
    return ramp_from_uniform(col("source_rank") % 3 + 1)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by tiered weights and return each document's sampled word count and positions."""
    plan = plan_curriculum(read_documents(spark, data_dir), tiered_schedule())
    usage_by_doc = plan.order.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return plan.documents.join(usage_by_doc, "doc_id", "left").select(
        *("doc_id", "size", "source_size", "target"),
        coalesce("taken", lit(0)).alias("taken"),
        *("source", "first_position", "last_position"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and hash each document's remaining bytes."""
    return remove_repeats(read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and hash each document's remaining text."""
    docs = read_documents(spark, data_dir)
    bitmaps = compute_keep_bitmaps(docs, min_documents=10, keep_first=False)
    digest = sha2(apply_keep_bitmap(col("text"), col("keep")), 256)
    return (
        hint_shuffle_join(bitmaps)
        .join(select_texts(deduplicate_by_doc_id(docs)), "doc_id")
        .select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
    )
