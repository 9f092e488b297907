"""Tests for source mixing: targets against a brute-force reference, and sampling properties."""

import re
from collections import Counter, defaultdict

import pytest

from cabstand.llm.mixing import MixConfig, allocate_budget, mix_sources
from cabstand.sources.literals import inline_table
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, add_conflicting_columns
from tests.support.results import get_physical_plan, rows, values

SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig(weights=(5, 2, 1), budget=1.5)

# The emoji sorts after the fullwidth letter by code point, but before it in UTF-16.
SOURCES = ["hot"] * 6 + ["B", "a", "a", "", "ｚ", "😀", "😀", None, None]


@pytest.fixture(scope="module")
def table():
    regular_rows = [
        (n, prose(n, 1 + n % 40), SOURCES[n % len(SOURCES)]) for n in range(600)
    ]
    edge_case_rows = [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *regular_rows,
        *edge_case_rows,
        (2000, None, "wordless"),
        (None, "no id", "B"),
    ]


@pytest.mark.parametrize(
    "mix", [MIX, MixConfig((1, 3), 0.3), MixConfig((1,), 5, most_epochs=3)]
)
def test_source_allocation_is_within_half_a_document_of_target(spark, table, mix):
    sizes = Counter()
    for _, text, source in table:
        sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.compute_source_targets(
        sizes, mix.weights, mix.budget, mix.most_epochs
    )

    rows_by_source = defaultdict(list)
    for row in allocate_budget(inline_table(spark, table, SCHEMA), mix).collect():
        rows_by_source[row.source].append(row)

    assert sum(map(len, rows_by_source.values())) == len(table)
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        deviation = abs(sum(row.taken for row in source_rows) - targets[source])
        assert deviation <= max(row.size for row in source_rows) / 2
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(mix.most_epochs, min(copies) + 1)


def test_mix_matches_allocation_regardless_of_partitioning(spark, table):
    docs = inline_table(spark, table, SCHEMA)
    copies = rows(allocate_budget(docs, MIX), "doc_id", "copies")
    mixed_df = mix_sources(add_conflicting_columns(docs.repartition(5)), MIX)
    assert rows(mixed_df, "doc_id", "epoch") == [
        (d, e + 1) for d, n in copies for e in range(n)
    ]
    assert corpora.preserves_conflicting_columns(mixed_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_small_budget_samples_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    mix = MixConfig(budget=0.02, quality="get(array(1, 3), int(doc_id % 3))")
    sample_counts = Counter(values(mix_sources(docs, mix), "doc_id % 3"))
    assert sample_counts.total() == 600 and not sample_counts[2]
    assert sample_counts[1] / 600 == pytest.approx(0.75, abs=0.06)


def test_duplicates_are_sampled_together_and_long_text_is_fully_counted(spark):
    data = [(1, "a b", "s")] * 3 + [(2, "word " * 300_000, "t")]
    allocation_df = allocate_budget(
        inline_table(spark, data, SCHEMA), MixConfig(budget=1)
    )
    assert rows(allocation_df, "doc_id", "size", "copies") == [(1, 2, 2)] * 3 + [
        (2, 300_000, 1)
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(inline_table(spark, [], SCHEMA), MIX).isEmpty()


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        MixConfig(weights=(1, 0))
