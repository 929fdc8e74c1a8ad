"""Store token ids in compact binary files that support random access to individual tokens.

A token folder contains the data files in ``codes`` and a Parquet table, ``index``, with each file's
name and start offset in the corpus. A file is a sequence of blocks of little-endian 64-bit words:

    MAGIC, block length in words, document count,
    document ids, document end offsets in tokens, tokens as ``DirectCodes``, TRAILER
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.batches import WorkerCache, map_arrow_batches, map_text_batches
from tillroll.llm.corpus import select_utf8_texts, deduplicate_by_doc_id
from tillroll.llm.direct_codes import DirectCodes
from tillroll.llm.ordering import with_prefix_sums
from tillroll.llm.words import WordMemo
from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAGIC = b"TOKDAC01"
TRAILER = b"TOKDEND\n"

BLOCK_TEXT_BYTES = 3 << 20
BLOCKS_PER_FILE = 32
MAX_BROADCAST_INDEX_BYTES = 64 << 20


class TokenBlock(NamedTuple):
    doc_ids: np.ndarray
    ends: np.ndarray
    tokens: DirectCodes


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    *,
    by_word: bool = False,
) -> None:
    """Tokenize full texts, append ``eos_token_id``, and write a new ``folder`` in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. Set ``by_word`` if the tokenizer discards
    whitespace and tokenizes words independently: each distinct word is then encoded only once.

    Null or empty text is stored as just ``eos_token_id``, and an empty table as an empty folder.
    Rows are deduplicated with ``deduplicate_by_doc_id``; other columns are ignored. Files are
    written through Spark's commit protocol, so a failed task leaves no partial output.
    """
    spark = docs.sparkSession
    encoder = WorkerCache(
        spark, _build_encoder, Path(tokenizer_path).read_text(encoding="utf-8"), by_word
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        tokens, offsets = encoder.get()(batch["text"])
        codes = DirectCodes.encode(
            np.insert(tokens.astype(np.uint32), offsets[1:], eos_token_id)
        )
        ends = offsets[1:] + np.arange(1, len(offsets))
        return [[_serialize_block(TokenBlock(batch["doc_id"].to_numpy(), ends, codes))]]

    texts = select_utf8_texts(deduplicate_by_doc_id(docs))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = map_text_batches(
        sorted_texts, encode_batch, "block binary", BLOCK_TEXT_BYTES
    )
    # The text writer emits each value's bytes unchanged, followed by the line separator.
    writer = blocks.select(col("block").cast("string")).write
    writer.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(
        f"{folder}/codes", compression="none", lineSep=TRAILER.decode()
    )
    _write_index(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document in a token folder.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for content, start in zip(batch["content"], batch["start"].to_pylist()):
            for block in read_blocks(content.as_buffer()):
                ids = np.split(
                    block.tokens.decode().astype("<u4", copy=False), block.ends[:-1]
                )
                sizes = np.diff(block.ends, prepend=0)
                yield [
                    block.doc_ids,
                    start + block.ends - sizes,
                    sizes,
                    [*map(bytes, ids)],
                ]
                start += len(block.tokens)

    files_with_offsets = join_dimension(
        _read_code_files(spark, folder),
        spark.read.parquet(f"{folder}/index").select("file", "start"),
        "file",
        spread_by="file",
        broadcast_up_to=MAX_BROADCAST_INDEX_BYTES,
    )
    return map_arrow_batches(
        files_with_offsets,
        decode_batch,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_blocks(content) -> Iterator[TokenBlock]:
    """Yield the blocks of a file given as bytes or a memory map, reading only their headers."""
    words = np.frombuffer(content, "<u8", len(content) // 8)
    while len(words):
        length, n_docs = words[1:3].tolist()
        if (
            words[0].tobytes() != MAGIC
            or words[length - 1 : length].tobytes() != TRAILER
        ):
            raise ValueError("This is not a whole token file")
        doc_ids, ends = words[3 : 3 + 2 * n_docs].view("<i8").reshape(2, n_docs)
        yield TokenBlock(doc_ids, ends, DirectCodes(words[3 + 2 * n_docs : length - 1]))
        words = words[length:]


def _serialize_block(block: TokenBlock) -> bytes:
    """Serialize a block, excluding its trailer."""
    body = [
        block.doc_ids.astype("<i8"),
        block.ends.astype("<i8"),
        block.tokens.words.astype("<u8"),
    ]
    header = np.array([4 + sum(map(len, body)), len(block.doc_ids)], "<u8")
    return b"".join([MAGIC, header, *body])


def _read_code_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/codes")
    return files.select(col("_metadata.file_name").alias("file"), "content")


def _write_index(spark: SparkSession, folder: str) -> None:
    def compute_file_stats(batch: pa.RecordBatch) -> Iterator[list]:
        for name, content in zip(batch["file"].to_pylist(), batch["content"]):
            if blocks := list(read_blocks(content.as_buffer())):
                yield [
                    [name],
                    blocks[0].doc_ids[:1],
                    [sum(len(block.tokens) for block in blocks)],
                ]

    schema = "file string, first_doc_id long, n_tokens long"
    with Intermediates() as scratch:
        file_stats = scratch.table(
            map_arrow_batches(
                _read_code_files(spark, folder), compute_file_stats, schema
            )
        )
        index = with_prefix_sums(
            file_stats, ["first_doc_id"], {"start": col("n_tokens")}, scratch
        )
        index.write.parquet(f"{folder}/index")


def _build_encoder(definition: str, by_word: bool) -> Encoder:
    """Build a function that maps texts to a flat array of token ids and per-text offsets."""
    # Spark allocates only one core to this worker.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = (
        pa.uint16() if max(tokenizer.get_vocab().values()) < 1 << 16 else pa.uint32()
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_by_document(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(encode([text])[0], np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets([*map(len, ids)])

    memo = WordMemo(encode, pa.list_(id_type))

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, word_offsets = memo(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    return encode_by_word if by_word else encode_by_document
