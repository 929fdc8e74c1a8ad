import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    make_messy_documents,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples
from tillroll.llm.corpus import resolve_tokenizer_path
from tillroll.llm.queries import PIECE_MODEL, word_piece_counts
from tillroll.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)

VOCABULARY = read_vocabulary(resolve_tokenizer_path(PIECE_MODEL))


def count_tokens_greedy(
    word: str, vocabulary: set[str], prefix: str = ""
) -> int | None:
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            remaining_count = (
                count_tokens_greedy(word[end:], vocabulary, "##") if word[end:] else 0
            )
            return None if remaining_count is None else remaining_count + 1
    return None


def build_wordpiece_tokenizer(vocabulary: list[str]) -> Tokenizer:
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(dict.fromkeys(["[UNK]", *vocabulary]))
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(rows) -> list[tuple]:
    doc_ids, texts = zip(*rows)
    encodings = build_wordpiece_tokenizer(VOCABULARY).encode_batch(
        [text or "" for text in texts]
    )
    return [
        (doc_id, len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for doc_id, encoding in zip(doc_ids, encodings)
    ]


def test_automaton_counts_match_greedy_reference():
    rng = random.Random(1)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(300):
        vocabulary = {
            rng.choice(["", "##"]) + random_word(5) for _ in range(rng.randrange(40))
        }
        automaton = LongestMatchAutomaton(vocabulary)
        for word in (random_word(12) for _ in range(50)):
            assert automaton.count(word) == count_tokens_greedy(word, vocabulary), (
                word,
                vocabulary,
            )


def test_sample_counts_match_wordpiece_tokenizer_without_shuffle(spark, sample_data):
    counts_df = word_piece_counts(spark, sample_data)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_rows_equal(
        counts_df, reference_token_counts(load_sample_texts(sample_data).items())
    )


def test_counts_tokens_in_edge_case_rows(spark):
    docs_df = make_messy_documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30)])
    )
    expected = reference_token_counts(collect_tuples(docs_df.select("doc_id", "text")))
    assert_rows_equal(count_tokens(docs_df, VOCABULARY), expected)
    assert count_tokens(docs_df.limit(0), VOCABULARY).count() == 0


def test_long_words_are_not_truncated(spark):
    docs_df = documents(spark, [(1, "a" * 1_000_001), (2, "a" * 1_000_000 + "b")])
    counts_df = count_tokens(docs_df, ["a", "##a", "##aa", "##" + "a" * 500 + "c"])
    assert_rows_equal(counts_df, [(1, 1, 500_001, 0), (2, 1, 1, 1)])


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\né\n##a\n", encoding="utf-8")
    build_wordpiece_tokenizer(["é", "##a"]).save(str(tmp_path / "tokenizer.json"))
    for name in ("vocab.txt", "tokenizer.json"):
        assert read_vocabulary(str(tmp_path / name)) == ["[UNK]", "é", "##a"]
