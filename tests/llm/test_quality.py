import math
import random
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    make_messy_documents,
    words_of,
)
from tests.support import assert_rows_equal, collect_tuples
from tillroll.llm.kneser_ney import fit_language_models, log_losses
from tillroll.llm.quality import evaluate_quality
from tillroll.llm.queries import quality_verdicts

BASE_RULE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_rules(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the textbook modified Kneser-Ney formulas."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, n) for n in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts: Counter, n: int) -> float:
        if not count_of_counts[n] or not count_of_counts[1] + count_of_counts[2]:
            return n / 2
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
        return estimate if 0 < estimate < n else n / 2

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(n, 3)] for byte, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def log_loss(self, text: str | None) -> float:
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(("order", "shard_entries"), [(3, 10**6), (5, 4000)])
def test_log_losses_on_unseen_texts_match_reference_model(spark, order, shard_entries):
    corpus = {"aa": [generate_text(n, 60) for n in range(20)], None: EDGE_CASE_TEXTS}
    training_rows = [
        (0, text, lang) for lang, texts in corpus.items() for text in texts
    ]
    models = fit_language_models(documents(spark, training_rows), order, shard_entries)
    assert (models.n_shards > 1) == (shard_entries < 10**6)

    reference_models = {
        lang: ReferenceKneserNey(corpus.get(lang, []), order)
        for lang in ("aa", None, "unseen")
    }
    context = b" ther"[1 - order :]
    total_prob = sum(
        reference_models["aa"].probability(context + bytes([byte]))
        for byte in range(256)
    )
    assert total_prob == pytest.approx(1)
    cases = [
        (text, lang)
        for lang in reference_models
        for text in [*EDGE_CASE_TEXTS, generate_text("unseen", 50)]
    ]
    result_df = log_losses(
        documents(spark, [(n, *case) for n, case in enumerate(cases)]), models
    )
    expected = {
        n: reference_models[lang].log_loss(text) for n, (text, lang) in enumerate(cases)
    }
    assert dict(collect_tuples(result_df)) == pytest.approx(expected, rel=1e-5)


def test_rejects_documents_outside_per_language_perplexity_bounds(shuffling_spark):
    rng = random.Random(1)
    # Synthetic low-quality text: random letters, and padding with no repeated word trigrams.
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(60)
    )
    padding = " ".join(word[:2] for word in generate_text("short words", 60).split())
    good = [(generate_text(n, 300), "aa") for n in range(30)] + [
        (generate_text("long", 100_000), "aa")
    ]
    good += [(generate_text(n, 100).upper(), None) for n in range(10)] + [
        (gibberish, "only this")
    ]
    outliers = [(gibberish, "aa"), (padding, "aa")]
    base_rule_failures = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        "a b c\n" * 20 + " \n \n" + generate_text(2, 59),
        "a a a a",
    ]
    cases = [*good, *outliers, *((text, "all fail") for text in base_rule_failures)]

    docs = make_messy_documents(
        shuffling_spark, [(n, *case) for n, case in enumerate(cases)]
    )
    result_df = evaluate_quality(docs).select("doc_id", *BASE_RULE_COLUMNS, "kept")
    expected = [
        (n, *reference_base_rules(text), n < len(good))
        for n, (text, _) in enumerate(cases)
    ]
    assert_rows_equal(result_df, expected)


def make_bilingual_cases() -> list[tuple[str, str | None, bool]]:
    """Return ``(text, lang, is_good)`` cases for a majority language and a small null-lang group."""
    rng = random.Random(2)

    def generate_gibberish() -> str:
        # Synthetic words of random letters, long enough to get high perplexity from a tiny model.
        return " ".join(
            "".join(rng.choices(string.ascii_letters, k=16)) for _ in range(60)
        )

    good = [(generate_text(n, 200), "large") for n in range(166)]
    good += [(generate_text(n, 200), None) for n in range(30)]
    bad = [(generate_gibberish(), lang) for lang in ("large", "large", None, None)]
    return [(*case, True) for case in good] + [(*case, False) for case in bad]


def collect_quality_results(spark, cases: list[tuple]):
    docs = documents(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    return evaluate_quality(docs).toArrow().sort_by("doc_id").to_pydict()


@pytest.fixture(scope="module")
def without_copies(spark):
    return collect_quality_results(spark, make_bilingual_cases())


@pytest.mark.parametrize("lang", ["large", None])
def test_exact_duplicates_do_not_affect_perplexity_or_bounds(
    spark, without_copies, lang
):
    cases = make_bilingual_cases() + [(generate_text(0, 200), lang, True)] * 100
    results = collect_quality_results(spark, cases)
    assert results["kept"] == [is_good for *_, is_good in cases]
    for name in ("perplexity", "lowest", "highest"):
        expected = [without_copies[name][cases.index(case)] for case in cases]
        assert results[name] == pytest.approx(expected)


@pytest.mark.parametrize("lang", ["large", None])
def test_near_duplicates_do_not_affect_filter_decisions(spark, without_copies, lang):
    words = generate_text(0, 200).split()
    near_duplicates = [
        [*words[:n], generate_text(("edit", n), 2), *words[n + 1 :]]
        for n in range(0, 200, 2)
    ]
    cases = make_bilingual_cases() + [
        (" ".join(variant), lang, True) for variant in near_duplicates
    ]
    results = collect_quality_results(spark, cases)
    assert results["kept"] == [is_good for *_, is_good in cases]
    for name in ("lowest", "highest"):
        expected = [math.log(bound) for bound in without_copies[name]]
        assert list(map(math.log, results[name][:200])) == pytest.approx(
            expected, rel=0.05
        )


def test_rejects_outliers_despite_wide_interquartile_range(spark):
    # Synthetic outliers: a third of the texts consist of concatenated word pairs.
    word_list_pairs = [
        (generate_text((n, 0), 60).split(), generate_text((n, 1), 60).split())
        for n in range(100)
    ]
    outliers = [
        (" ".join(map("".join, zip(*pair))), "large", False) for pair in word_list_pairs
    ]
    cases = make_bilingual_cases() + outliers
    assert collect_quality_results(spark, cases)["kept"] == [
        is_good for *_, is_good in cases
    ]


def test_sample_filter_decisions_match_quality_labels(spark, sample_data):
    results = quality_verdicts(spark, sample_data).toArrow()
    texts = load_sample_texts(sample_data)
    assert_rows_equal(
        results.select(["doc_id", *BASE_RULE_COLUMNS]),
        [(n, *reference_base_rules(text)) for n, text in texts.items()],
    )

    labeled = results.join(
        pq.read_table(f"{sample_data}/labels.parquet"), "doc_id"
    ).to_pandas()
    retention_rates = labeled[~labeled.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98
    assert retention_rates[0] < 0.05
