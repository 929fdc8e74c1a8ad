from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    make_messy_documents,
)
from tests.support import assert_rows_equal, collect_tuples
from tillroll.llm.arrays import mix64
from tillroll.llm.corpus import resolve_tokenizer_path
from tillroll.llm.merge_dropout import PieceModel, decode_pieces, encode_with_dropout
from tillroll.llm.queries import PIECE_MODEL, dropout_encodings
from tillroll.session import create_small_dataframe

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
LONG_RUNS = [
    " " * 150,
    "a" * 131,
    "=" * 64,
    "-" * 65,
    generate_text(1, 40).replace(" ", ""),
]


@pytest.fixture(scope="module")
def encode():
    model = PieceModel(Path(MODEL_PATH).read_bytes())

    def encode_texts(texts: list[str], dropout: float) -> list[list[int]]:
        ids, offsets = model.encode(
            texts, np.arange(len(texts), dtype=np.uint64), dropout
        )
        return [part.tolist() for part in np.split(ids, offsets[1:-1])]

    return encode_texts


def reference_bpe_encode(text: str, key: int, dropout: float) -> list[int]:
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            if piece_id := REFERENCE_TOKENIZER[left + right]:
                random_value = (
                    mix64(
                        np.array(
                            [key + position * len(REFERENCE_TOKENIZER) + piece_id],
                            np.uint64,
                        )
                    )[0]
                    / 2**64
                )
                if random_value >= dropout:
                    candidates.append(
                        (
                            -REFERENCE_TOKENIZER.get_score(piece_id),
                            index,
                            position,
                            left + right,
                        )
                    )
        if not candidates:
            return [REFERENCE_TOKENIZER[symbol] for _, symbol in symbols]
        _, index, *merged = min(candidates)
        symbols[index : index + 2] = [merged]


def test_encoding_without_dropout_matches_sentencepiece(encode, sample_data):
    texts = [(text or "").replace("▁", "") for text in EDGE_CASE_TEXTS]
    texts += [*LONG_RUNS, *list(load_sample_texts(sample_data).values())[:200]]
    assert encode(texts, 0) == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_merge_dropout_is_determined_by_hash(encode, dropout):
    texts = [
        *LONG_RUNS,
        *(generate_text(n, 12) for n in range(10)),
        "internationalization",
    ]
    expected = [
        reference_bpe_encode(text, key, dropout) for key, text in enumerate(texts)
    ]
    assert encode(texts, dropout) == expected


def test_dropout_increases_token_count_and_round_trips_through_sentencepiece(
    spark, sample_data
):
    texts = load_sample_texts(sample_data)
    rows = collect_tuples(dropout_encodings(spark, sample_data))
    assert {
        doc_id: REFERENCE_TOKENIZER.decode(ids) for doc_id, ids, _, _ in rows
    } == texts
    assert all(lossless and n_tokens == len(ids) for _, ids, n_tokens, lossless in rows)
    baseline_token_count = sum(
        map(len, REFERENCE_TOKENIZER.encode(list(texts.values())))
    )
    assert 1.03 < sum(row[2] for row in rows) / baseline_token_count < 1.3


def test_edge_case_rows_round_trip(spark):
    docs = make_messy_documents(
        spark, enumerate([generate_text(1, 200_000), "z" * 20_000, *EDGE_CASE_TEXTS])
    )
    decoded_df = decode_pieces(encode_with_dropout(docs, MODEL_PATH, 0.3), MODEL_PATH)
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, text or "")
            for doc_id, text in collect_tuples(docs.select("doc_id", "text"))
        ],
    )
    assert encode_with_dropout(docs.limit(0), MODEL_PATH).count() == 0


def test_token_ids_depend_on_seed_and_document_but_not_partitioning(spark):
    docs = documents(
        spark, [(doc_id, generate_text("same", 50)) for doc_id in range(9)]
    )

    def collect_token_ids(df, seed: int) -> dict:
        return {
            row[0]: tuple(row[1])
            for row in collect_tuples(encode_with_dropout(df, MODEL_PATH, seed=seed))
        }

    baseline = collect_token_ids(docs.coalesce(1), 1)
    assert baseline == collect_token_ids(docs.repartition(2), 1)
    assert (
        len({*baseline.values(), *collect_token_ids(docs.coalesce(1), 2).values()})
        == 18
    )


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    lead_byte_id = REFERENCE_TOKENIZER["<0xE2>"]
    rows = [
        (1, None),
        (2, [1, REFERENCE_TOKENIZER["▁a"], 2]),
        (3, [0, -5, None, 10**6, lead_byte_id]),
    ]
    encoded_df = create_small_dataframe(
        spark, rows, "doc_id long, ids array<int>"
    ).coalesce(1)
    assert_rows_equal(
        decode_pieces(encoded_df, MODEL_PATH), [(1, ""), (2, "a"), (3, "�" * 5)]
    )
