"""Tests for the corpus queries on sample data, against DuckDB, brute force or held-out labels."""

import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from cabstand.llm import expected_sql, queries
from cabstand.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.results import assert_matches_sql, rows

FIRST_ID = 10**9


@pytest.fixture(scope="module")
def corpus(samples, tmp_path_factory) -> str:
    """Write the smallest sample plus edge-case texts, short benchmark items and duplicate pages."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": ("doc_id", "text", EDGE_CASE_TEXTS * 2),
        "benchmark": ("item_id", "text", (None, "", "two words", "of the")),
        "pages": ("page_id", "html", (*EDGE_CASE_TEXTS, "é" * 500, "x" * 999) * 3),
        "labels": ("doc_id", "toxic", (None, 0)),
    }
    for name, (id_col, value_col, values) in edge_cases.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        extra_rows = [
            {id_col: i, value_col: value} for i, value in enumerate(values, FIRST_ID)
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str | None]:
    columns = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "benchmark_contamination", "near_duplicate_documents"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    result_df = getattr(queries, name)(spark, corpus)
    assert_matches_sql(result_df, getattr(expected_sql, name.upper()), corpus)


def test_repeated_passages_match_brute_force(spark, corpus, texts):
    expected = brute_force.find_repeated_spans(list(texts.values()), 200)
    assert rows(queries.repeated_passages(spark, corpus)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(texts, expected)
    ]


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (queries.source_mix, "taken <= 2 * size AND target <= 2 * source_size"),
        (queries.compression_quality, "NOT (kept AND base_failed)"),
        (
            queries.token_counts,
            "n_tokens <= n_bytes AND over_limit = (n_tokens > 1024)",
        ),
        (queries.backoff_scores, "log10_score <= 0 AND n_unseen <= n_backed_off"),
        (
            queries.toxicity_scores,
            "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.7)",
        ),
        (
            queries.site_quality_scores,
            "score BETWEEN 0 AND 1 AND kept = (score >= 0.5)",
        ),
    ],
)
def test_query_returns_one_valid_row_per_document(spark, corpus, texts, query, holds):
    assert rows(query(spark, corpus), "doc_id", holds) == [
        (doc_id, True) for doc_id in texts
    ]


def test_cli_writes_complete_result(spark, corpus, texts, tmp_path):
    main(["compression_quality", "--source", corpus, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(texts)


def test_detects_toxicity_in_held_out_documents_without_label_leakage(
    spark, samples, tmp_path
):
    sample_dir = samples / "sf0.1"
    labels_df = queries.read_table(spark, str(sample_dir), "labels")
    flipped_label = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copy(sample_dir / "documents.parquet", tmp_path)

    scores_df = queries.toxicity_scores(spark, str(tmp_path)).filter("held_out")

    # Exclude low-quality documents: they keep their label even if noise replaced all the toxic text.
    eval_df = scores_df.join(labels_df.filter("quality = 1"), "doc_id")
    tp_sql = "sum(predicted * toxic)"
    ((precision, recall),) = rows(
        eval_df, f"{tp_sql} / sum(predicted)", f"{tp_sql} / sum(toxic)"
    )
    assert precision > 0.95 and recall > 0.95
