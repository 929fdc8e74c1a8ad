import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    assign_sparse_ids,
    make_messy_documents,
)
from tests.support import assert_rows_equal, collect_tuples
from tillroll.llm import token_files
from tillroll.llm.corpus import resolve_tokenizer_path
from tillroll.llm.direct_codes import DirectCodes
from tillroll.llm.queries import WORD_TOKENIZER, token_file_checksums
from tillroll.llm.token_files import read_blocks, read_token_files, write_token_files


def reference_encode(texts, tokenizer_name: str, eos_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    doc_ids, rows, start = sorted(texts), [], 0
    encodings = tokenizer.encode_batch(
        [texts[doc_id] or "" for doc_id in doc_ids], add_special_tokens=False
    )
    for doc_id, encoding in zip(doc_ids, encodings):
        token_ids = np.array([*encoding.ids, eos_id], "<u4")
        rows.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    return rows


@pytest.mark.parametrize("widths", [None, [32], [8, 8, 8, 8], [1, 3, 7, 21]])
@pytest.mark.parametrize("size", [0, 1, 64, 513, 20_000])
def test_direct_codes_round_trip_and_support_random_access(size, widths):
    rng = np.random.default_rng(size)
    values = rng.integers(1 << 32, size=size) >> rng.integers(33, size=size)
    codes = DirectCodes(DirectCodes.encode(values, widths).words.copy())
    indexes = rng.permutation(size)
    assert codes.decode().tolist() == values.tolist()
    assert codes.take(indexes).tolist() == values[indexes].tolist()


def test_direct_codes_compress_small_values_and_reject_invalid_arguments():
    values = np.array([3] * 9_900 + [60_000] * 100)
    codes = DirectCodes.encode(values)
    assert codes.words.nbytes * 8 / len(values) < 3.5
    with pytest.raises(IndexError):
        codes.take([10_000])
    with pytest.raises(ValueError, match="cannot hold"):
        DirectCodes.encode(values, [4, 4])


def test_sample_checksums_match_reference_encoding(spark, sample_data):
    expected = reference_encode(load_sample_texts(sample_data), WORD_TOKENIZER, 2)
    actual_df = token_file_checksums(spark, sample_data)
    assert_rows_equal(actual_df, [(*row[:3], zlib.crc32(row[3])) for row in expected])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_files_and_blocks(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "BLOCK_TEXT_BYTES", 300)
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 3)
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 50_000),
            *(generate_text(n, n) for n in range(40)),
        ]
    )
    output_dir = str(tmp_path / "with space")
    docs_df = make_messy_documents(spark, texts.items())
    write_token_files(
        docs_df,
        output_dir,
        resolve_tokenizer_path(name),
        7,
        by_word=name == WORD_TOKENIZER,
    )
    expected = reference_encode(texts, name, 7)
    assert_rows_equal(read_token_files(spark, output_dir), expected)

    corpus = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    index = collect_tuples(
        spark.read.parquet(f"{output_dir}/index").select("file", "start")
    )
    assert len(index) > 3
    for file, start in index:
        for block in read_blocks(np.memmap(f"{output_dir}/codes/{file}", mode="r")):
            positions = np.arange(len(block.tokens))[::-7]
            assert (
                block.tokens.take(positions).tolist()
                == corpus[start + positions].tolist()
            )
            start += len(block.tokens)
    with pytest.raises(ValueError, match="not a whole token file"):
        list(read_blocks(np.memmap(f"{output_dir}/codes/{file}", mode="r")[:-8]))


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
