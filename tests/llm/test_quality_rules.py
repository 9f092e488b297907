"""Tests for base quality metrics against a brute-force reference, and compression ratio bands."""

import base64
import random

import pytest

from cabstand.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    fit_bands,
    measure_quality,
)
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import get_physical_plan, rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_base85_noise(n_words: int) -> str:
    randbytes = random.Random(0).randbytes
    return " ".join(base64.b85encode(randbytes(24)).decode() for _ in range(n_words))


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "A", "é#", "<|>", " ", " ", "\n", "\n", "\r\n", "\t", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)),
        *(["x y", "z x y z"] * 2),
        prose(1, 49),
        prose(1, 50),
        prose(2, 200_000),
    ]
    actual = rows(
        measure_quality(documents(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == [
        (n, *brute_force.compute_base_metrics(text)) for n, text in enumerate(texts)
    ]


def test_low_quality_texts_are_rejected_with_expected_reason(spark):
    template = " ".join(
        f"the-catalogue-item-number-{n:04d}-is-out-of-stock" for n in range(200)
    )
    # Synthetic low-quality texts, keyed by expected rejection reason.
    bad_texts = {
        "too_short": prose(1, 20),
        "repeated_words": "buy it now " * 100,
        "repetitive": template,
        "incompressible": make_base85_noise(200),
        "odd_chunks": f"{template} {make_base85_noise(200)}",
    }
    actual = rows(
        measure_quality(documents(spark, bad_texts.values())),
        "doc_id",
        "kept",
        "reason",
    )
    assert actual == [
        (doc_id, False, reason) for doc_id, reason in enumerate(bad_texts)
    ]


def test_prose_of_any_length_is_kept(spark):
    texts = [
        prose(seed, n)
        for seed in range(5)
        for n in (50, 80, 200, 1000, 10_000, 100_000)
    ]
    assert measure_quality(documents(spark, texts)).filter("NOT kept").isEmpty()


def test_filter_ignores_ids_preserves_columns_and_avoids_shuffle(spark):
    data = [(None, prose(1)), (1, prose(1)), (1, prose(1)), (1, None), (2, "")]
    filtered_df = drop_low_quality(add_conflicting_columns(create_docs_df(spark, data)))
    assert rows(filtered_df, "doc_id", "text") == data[:3]
    assert corpora.preserves_conflicting_columns(filtered_df)
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_handles_empty_input_and_null_text(spark):
    assert measure_quality(documents(spark, [])).isEmpty()
    metrics_df = measure_quality(documents(spark, [None]))
    assert rows(metrics_df) == [(0, 0, 0, 0, 0, 0, True, False, None, 0, "too_short")]


def test_fitted_bands_keep_only_in_distribution_texts(spark):
    def make_log_text(seed: int) -> str:
        rng = random.Random(seed)
        codes = (rng.randrange(10**5) for _ in range(rng.randrange(60, 150)))
        return " ".join(
            f"the-meter-of-cab-{code}-was-read-at-the-stand" for code in codes
        )

    train_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, prose(1), *map(make_log_text, range(200))])
    )
    held_out_df = documents(spark, [prose(2), *map(make_log_text, range(200, 220))])
    assert rows(drop_low_quality(held_out_df), "doc_id") == [(0,)]
    filtered_df = drop_low_quality(held_out_df, fit_bands(train_df, tail=0.02))
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(1, 21)]


@pytest.mark.parametrize("texts", [[], [None, prose(1)]])
def test_fit_bands_returns_defaults_with_too_few_texts(spark, texts):
    assert fit_bands(documents(spark, texts)) == QualityRules()


@pytest.mark.parametrize(
    "bands", [(), ((64, 0.9, 0.5),), ((64, 0.1, 0.9), (32, 0.1, 0.9))]
)
def test_rejects_empty_or_unordered_bands(bands):
    with pytest.raises(ValueError):
        QualityRules(bands=bands)
