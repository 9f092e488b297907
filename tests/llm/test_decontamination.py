"""Tests for benchmark decontamination against a brute-force reference."""

import re

import pytest

from cabstand.llm.decontamination import (
    MatchConfig,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from cabstand.sources.literals import inline_table
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import get_physical_plan, rows

QUESTION = "Which of the twelve rivers, by length, runs into the Ödland sea at 4?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper()),
    (10, QUESTION.upper()),
    (2, "two words"),
    (3, None),
    (4, "?!"),
    (None, "item without a name"),
    (5, prose(5, 40)),
]


@pytest.fixture
def benchmark(spark):
    return inline_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(4, broadcast_windows=25)]
)
def test_contamination_matches_brute_force(spark, benchmark, matching):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(1)} {QUESTION} {prose(2)}",
        QUESTION.replace(" ", " _ ").replace("Ö", "ö"),
        " ".join(QUESTION.split()[:9]),
        f"{QUESTION} two words two words. An ITEM without a name",
        prose(3),
        f"{prose(6, 100_000)} {prose(5, 25)}",
        "two words " * 20_000,
    ]
    result_df = find_contamination(documents(spark, texts), benchmark, matching)
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (
            doc_id,
            *brute_force.compute_contamination(
                text, BENCHMARK_ITEMS, matching.window_words
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_span_removal_preserves_other_text_and_columns(spark, benchmark):
    texts = [
        None,
        "",
        "No hit;  here.",
        f"-- Ask: {QUESTION} Then TWO-words, end.",
        "two words!",
    ]
    clean_df = remove_contaminated_spans(
        add_conflicting_columns(documents(spark, texts)), benchmark
    )
    assert rows(clean_df, "doc_id", "text") == list(
        enumerate([*texts[:3], "-- Ask: Then end.", ""])
    )
    assert corpora.preserves_conflicting_columns(clean_df)


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark, benchmark):
    data = [
        (None, "clean"),
        (None, QUESTION),
        (1, "clean"),
        (1, "clean"),
        (1, QUESTION),
    ]
    docs = add_conflicting_columns(create_docs_df(spark, data))
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
    ]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    result_df = find_contamination(documents(spark, ["two words"]), benchmark.limit(0))
    assert rows(result_df) == [(0, 2, 0, [], [])]


def test_rejects_zero_window_size():
    with pytest.raises(ValueError):
        MatchConfig(window_words=0)
