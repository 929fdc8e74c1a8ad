from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_messy_documents,
)
from tests.support import collect_tuples
from tillroll.llm.corpus import resolve_tokenizer_path
from tillroll.llm.queries import PIECE_MODEL
from tillroll.sources.scratch import create_temporary_folder

FOOTER = "Subscribe to our made-up newsletter"
CLEAN_TEXTS = {n: generate_text(n, 200) for n in range(24)}
TEXTS = {
    **{n: f"{text}\n{FOOTER}" for n, text in CLEAN_TEXTS.items()},
    **dict.fromkeys(range(100, 112), generate_text("many copies", 200)),
    200: CLEAN_TEXTS[5] + " then",
    201: CLEAN_TEXTS[6],
    **dict(enumerate([*EDGE_CASE_TEXTS, "buy it now " * 40], start=300)),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    stage_outputs = {}
    docs = make_messy_documents(
        spark, [(n, text, "aa", ["a", "b", None][n % 3]) for n, text in TEXTS.items()]
    )
    stage_outputs["input"] = docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        stage_outputs[name] = docs = spark.read.parquet(str(output_dir / name))
    return stage_outputs


def collect_stage_texts(outputs, stage: str) -> list[tuple]:
    return sorted(collect_tuples(outputs[stage].select("doc_id", "text")))


def test_all_stages_except_last_preserve_schema(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert outputs[name].filter("n_chars != length(text)").isEmpty()


def test_each_filter_removes_only_targeted_content(outputs):
    assert collect_stage_texts(outputs, "quality_rules") == [
        row for row in TEXTS.items() if row[0] < 300
    ]
    originals = sorted({**CLEAN_TEXTS, 0: TEXTS[0], 100: TEXTS[100]}.items())
    assert collect_stage_texts(outputs, "line_dedup") == [
        *originals,
        (200, TEXTS[200]),
        (201, TEXTS[201]),
    ]
    assert collect_stage_texts(outputs, "jaccard_join") == originals


def test_mix_matches_weights_and_encodings_are_ordered_and_distinct(outputs):
    source_counts = dict(
        collect_tuples(outputs["source_mixing"].groupBy("source").count())
    )
    assert source_counts == pytest.approx(
        {"a": 25 / 6, "b": 50 / 6, None: 75 / 6}, abs=0.6
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    encoded = sorted(
        collect_tuples(outputs["sentencepiece"].select("sequence_no", "doc_id", "ids"))
    )
    files = sorted(outputs["source_mixing"].inputFiles())
    mixed = [row[:2] for file in files for row in collect_tuples(pq.read_table(file))]
    assert [(n, (doc_id, tokenizer.decode(ids))) for n, doc_id, ids in encoded] == [
        *enumerate(mixed)
    ]
    assert len(set(mixed)) < len({tuple(ids) for _, _, ids in encoded}) == len(mixed)


def test_run_matches_staged_output_and_cleans_up_unused_intermediates(
    spark, outputs, tmp_path
):
    outputs["input"].write.parquet(str(tmp_path / "documents.parquet"))
    scratch_root = Path(create_temporary_folder(spark).path).parent
    existing_dirs = set(scratch_root.iterdir())
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    remaining_dirs = {
        folder.name for folder in set(scratch_root.iterdir()) - existing_dirs
    }
    assert remaining_dirs == {
        Path(file).parents[1].name for file in encoded_df.inputFiles()
    }
    assert sorted(collect_tuples(encoded_df)) == sorted(
        collect_tuples(outputs["sentencepiece"])
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
