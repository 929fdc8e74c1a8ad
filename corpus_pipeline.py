"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents in training order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillroll.llm.corpus import WORD_PATTERN, read_documents, resolve_tokenizer_path
from tillroll.llm.curriculum import apply_training_order, plan_curriculum
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.line_dedup import drop_shared_lines
from tillroll.llm.merge_dropout import encode_with_dropout
from tillroll.llm.ordering import with_row_numbers
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import PIECE_MODEL, tiered_schedule
from tillroll.sources.scratch import Intermediates, releasing_intermediates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity bounds."""
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    This retains one copy of a heavily duplicated document. Documents with no words left are dropped.
    """
    deduped_df = drop_shared_lines(docs, min_documents=10, keep_first=True)
    n_chars = length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    return deduped_df.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", n_chars
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort in training order."""
    return apply_training_order(docs, plan_curriculum(docs, tiered_schedule()))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Losslessly encode each row as SentencePiece ids, with BPE dropout so that repeats differ.

    ``sequence_no`` is the row's position in the training order.
    """
    numbered_df = with_row_numbers(docs.select("doc_id", "text"), "sequence_no")
    return encode_with_dropout(
        numbered_df, resolve_tokenizer_path(PIECE_MODEL), place="sequence_no"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing between stages."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    *upstream_stages, (_, final_stage) = STAGES
    with Intermediates() as scratch:
        for _, stage in upstream_stages:
            with releasing_intermediates():
                docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return final_stage(spark, scratch.keep(docs), sf_dir)
