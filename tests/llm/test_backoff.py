"""Tests for Stupid Backoff scoring against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import backoff
from cabstand.llm.backoff import BackoffConfig, score_fluency
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import rows

SCORE_COLUMNS = ("doc_id", "n_words", "n_backed_off", "n_unseen", "log10_score")


@pytest.mark.parametrize(
    "model",
    [
        BackoffConfig(),
        BackoffConfig(order=1),
        BackoffConfig(4, 0.25, block_bytes=300, shard_ngrams=2000),
        BackoffConfig(2, block_bytes=100, shard_ngrams=8000, band_blocks=4),
    ],
)
def test_scores_match_brute_force(spark, model):
    rng = random.Random(1)
    short_texts = (
        " ".join(rng.choices("aaabbcdE", k=rng.randrange(30))) for _ in range(40)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *short_texts,
        prose(1),
        prose(1),
        prose(2, 20_000),
        "the " * 9000,
    ]
    actual = rows(score_fluency(documents(spark, texts), model), *SCORE_COLUMNS)
    expected = brute_force.compute_backoff_scores(texts, model.order, model.factor)
    assert actual == [pytest.approx((i, *scores)) for i, scores in enumerate(expected)]


@pytest.mark.parametrize(
    "model", [BackoffConfig(), BackoffConfig(2, block_bytes=100, band_blocks=8)]
)
def test_counts_come_only_from_trusted_corpus(spark, model):
    rng = random.Random(2)
    short_texts = [
        " ".join(rng.choices("aaabbcdE", k=rng.randrange(30))) for _ in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *short_texts[:25], prose(1), prose(1), prose(2)]
    trusted = [*EDGE_CASE_TEXTS, *short_texts[20:], prose(2), "a " * 300]
    scores_df = score_fluency(
        documents(spark, texts), model, documents(spark, trusted).select("text")
    )
    expected = brute_force.compute_backoff_scores(
        texts, model.order, model.factor, trusted
    )
    assert rows(scores_df, *SCORE_COLUMNS) == [
        pytest.approx((i, *scores)) for i, scores in enumerate(expected)
    ]


def test_all_words_are_unseen_with_empty_trusted_corpus(spark):
    scores_df = score_fluency(
        documents(spark, ["a b", "a b"]), BackoffConfig(order=1), documents(spark, [])
    )
    assert rows(scores_df, "n_words", "n_unseen") == [(2, 2), (2, 2)]


def test_band_counts_can_exceed_32_bits():
    cell = {
        "band": 0,
        "shard": 0,
        "ngrams": bytes(8),
        "counts": np.uint32(2**31).tobytes(),
    }
    band = backoff._merge_band_cells(np.uint32, pa.Table.from_pylist([cell] * 4))
    packed_counts = backoff._lookup_external_counts(
        np.int64, pa.concat_tables([band] * 3)
    )
    assert backoff._unpack_counts(packed_counts).tolist() == [2**34] * 3


def test_reordered_words_have_higher_perplexity(spark):
    sentence = "the cat sat on the mat and the dog lay by the door"
    texts = [
        sentence,
        " ".join(sorted(sentence.split())),
        *(f"{sentence} {n}" for n in range(5)),
    ]
    perplexities = dict(
        rows(score_fluency(documents(spark, texts)), "doc_id", "perplexity")
    )
    assert perplexities[1] > 5 * perplexities[0]


def test_rows_with_null_or_duplicate_ids_are_scored_separately(spark):
    docs = add_conflicting_columns(
        create_docs_df(spark, [(None, None), (1, "a b"), (1, "a b")])
    )
    actual = rows(
        score_fluency(docs), "doc_id", "n_words", "round(perplexity * perplexity, 9)"
    )
    assert actual == [(None, 0, None), (1, 2, 2), (1, 2, 2)]


def test_handles_empty_and_single_document_input(spark):
    assert score_fluency(documents(spark, [])).isEmpty()
    assert rows(score_fluency(documents(spark, ["a a"])), "n_words", "n_unseen") == [
        (2, 2)
    ]
