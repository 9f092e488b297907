"""Tests for the label model on simulated voters and the toxicity model on held-out documents."""

from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm.label_model import LabelModel
from cabstand.llm.tables import working_tables
from cabstand.llm.toxicity import ToxicityModel
from cabstand.llm.voters import Voters, induce_terms
from cabstand.sources.literals import inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int, slurs: list[str]) -> str:
    """Generate synthetic test prose containing three terms from ``slurs``."""
    chosen = (slurs[(seed + 3 * step * step) % len(slurs)] for step in range(3))
    return " ".join(
        f"{prose(seed * 7 + n, 25)} {slur.title()}!" for n, slur in enumerate(chosen)
    )


def test_label_model_recovers_accuracies_and_detects_duplicate_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    tpr = [0.9, 0.8, 0.7, 0.6, 0.8, 0.5]
    fpr = [0.02, 0.05, 0.01, 0.1, 0.03, 0.2]
    rates = np.where(y_true[:, None], tpr, fpr)
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack([votes, votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.correlations[5, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.98
    assert model.posterior(np.array([[0, 0, 0, 0, 0, 1, 1]])) < 0.01


def test_few_labels_suffice_to_classify_rare_subgroup_missed_by_half_the_voters():
    rng = np.random.default_rng(0)
    subgroups = rng.choice(3, 50_000, p=[0.9, 0.07, 0.03])
    rates = np.array([[0.001] * 12, [0.7] * 12, [0.0] * 6 + [0.7] * 6])[subgroups]
    votes = (rng.random(rates.shape) < rates).astype(int)
    labels = np.where(rng.random(len(subgroups)) < 0.1, subgroups > 0, -1)
    patterns, counts = np.unique(
        np.column_stack([labels, votes]), axis=0, return_counts=True
    )
    pattern_labels = np.where(patterns[:, 0] < 0, np.nan, patterns[:, 0])

    model = LabelModel.fit(patterns[:, 1:], counts, pattern_labels)

    assert np.mean(model.posterior(votes[subgroups == 2]) > 0.7) > 0.9


def test_lexicons_and_patterns_respect_word_boundaries():
    voters = Voters(terms=("zorg", "blip "))
    # The abusive text is synthetic test data.
    texts = [
        "You're such an IDIOT.",
        "Zorgish blip",
        "foolproof blips, a classic scrap",
    ]
    matches = [
        set(compress(voters.names, doc_votes))
        for doc_votes in voters.votes(pa.array(texts))
    ]
    assert {"insult", "name_calling"} <= matches[0]
    assert "at_least_2_and_1.0%" in matches[1]
    assert not matches[2]


def test_learns_unknown_slurs_from_labels_and_flags_unlabeled_documents(spark):
    slurs = [f"zorg{suffix}" for suffix in "a er ish ling ette ul ox ami une".split()]
    texts = [
        make_toxic_text(n, slurs) if n % 8 == 0 else prose(n, 20 + n % 200)
        for n in range(800)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (300, None),
        (None, 1),
        (0, 1),
    ]
    docs = add_conflicting_columns(documents(spark, texts))

    model = ToxicityModel.fit(
        docs, inline_table(spark, labels, LABELS_SCHEMA), most_examples=500
    )

    assert "zorg" in model.voters.terms
    flagged = rows(model.score(docs).filter("doc_id >= 300 AND score >= 0.7"), "doc_id")
    assert flagged == [(n,) for n in range(304, 800, 8)]


def test_near_duplicates_of_one_toxic_text_induce_no_terms(spark):
    near_duplicates = [
        replace_random_words(prose(1000), seed, seed % 6) for seed in range(80)
    ]
    docs = documents(spark, [*near_duplicates, *map(prose, range(300))])
    examples = docs.selectExpr("*", "double(doc_id < 100) AS target")
    with working_tables(spark) as store:
        assert induce_terms(examples, store) == []


def test_single_term_in_long_text_triggers_no_votes():
    assert not Voters().votes(pa.array([f"{prose(1, 5000)} trash"])).any()


def test_built_in_voters_score_edge_case_rows_without_labels(spark):
    slurs = ["idiot", "vile", "vermin", "moron", "bullshit", "stupid", "scum"]
    texts = [
        make_toxic_text(n, slurs) if n % 8 == 0 else prose(n, 1 + n % 200)
        for n in range(400)
    ]
    model = ToxicityModel.fit(
        documents(spark, texts), inline_table(spark, [], LABELS_SCHEMA)
    )
    edge_cases = [(None, text) for text in (*EDGE_CASE_TEXTS, prose(1, 150_000))] + [
        (1, make_toxic_text(1, slurs))
    ] * 2

    scores = rows(
        model.score(create_docs_df(spark, edge_cases)),
        "doc_id",
        "score >= 0.7",
        "score > 0",
    )

    assert scores == [(None, False, True)] * 7 + [(1, True, True)] * 2


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = ToxicityModel.fit(
        documents(spark, []), inline_table(spark, [], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert rows(model.score(documents(spark, [None]))) == [(0, 0.5)]
