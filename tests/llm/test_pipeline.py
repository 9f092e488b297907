"""End-to-end tests for the corpus pipeline, with documents crafted to exercise each stage."""

import pytest

import corpus_pipeline
from cabstand import filesystem
from cabstand.sources.literals import inline_table
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    add_conflicting_columns,
)
from tests.support.faults import stop_at
from tests.support.results import list_data_files, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUOTED, QUESTION = prose(50, 60), prose(51, 15)


def table(spark, texts):
    data = [
        (n, text, "en", f"s{n % 2}", text and len(text) or 0)
        for n, text in texts.items()
    ]
    return inline_table(spark, data, SCHEMA).coalesce(2)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = inline_table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_removes_dirty_data_and_mixes_clean_documents(spark, folder):
    clean_texts = {doc_id: prose(doc_id, 200) for doc_id in range(20)}
    dirty_texts = {
        **dict(enumerate(EDGE_CASE_TEXTS, 100)),
        110: "buy it now " * 100,
        111: clean_texts[1],
        112: replace_random_words(clean_texts[2], 0, 2),
        114: f"{prose(60)} {QUOTED}",
        116: f"{QUOTED} {prose(61)}",
        118: f"{prose(62)} {QUESTION} {prose(63)}",
    }
    docs = add_conflicting_columns(table(spark, clean_texts | dirty_texts))
    docs.write.parquet(f"{folder}/documents.parquet")

    mixed_df = corpus_pipeline.run(spark, folder)

    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert corpora.preserves_conflicting_columns(mixed_df)
    assert mixed_df.filter("n_chars != length(text)").isEmpty()
    output_texts = {row.doc_id: row.text for row in mixed_df.collect()}
    assert output_texts.pop(114).strip() == prose(60).strip()
    assert output_texts.pop(116).strip() == prose(61).strip()
    assert output_texts.items() <= clean_texts.items() and len(output_texts) >= 18


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_rows(spark, folder, name, stage):
    nulls_df = inline_table(spark, [(None,) * 5] * 2, SCHEMA)
    assert stage(spark, nulls_df.limit(0), folder).isEmpty()
    result_df = stage(spark, nulls_df, folder)
    assert result_df.dtypes[:5] == nulls_df.dtypes
    assert result_df.count() == (0 if name in ("quality_rules", "source_mix") else 2)


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    filter_stages = [corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", filter_stages)
    texts = [prose(1), f"{prose(2)} {QUESTION}", "short"]
    output_dir = tmp_path / "mix"
    table(spark, dict(enumerate(texts))).write.parquet(f"{folder}/documents.parquet")
    with stop_at(filesystem, "rename", call=2):
        corpus_pipeline.main(["--source", folder, "--output", str(output_dir)])
    committed_files = list_data_files(output_dir)
    assert {name.partition("/")[0] for name in committed_files} == {
        "quality_rules.parquet"
    }

    sizes_df = corpus_pipeline.build(spark, folder, str(output_dir))

    assert committed_files < list_data_files(output_dir)
    assert rows(sizes_df) == [
        (step, stage, 3 - step, len("".join(texts[: 3 - step]).encode()))
        for step, stage in enumerate(["input", "quality_rules", "decontamination"])
    ]
