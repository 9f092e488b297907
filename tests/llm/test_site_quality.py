"""Tests for the quality classifier on held-out documents and for site-level shrinkage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from cabstand.llm.queries import read_table
from cabstand.llm.site_quality import (
    fit_quality_classifier,
    score_quality,
    parse_host_and_path,
)
from cabstand.sources.literals import inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import rows

EVIDENCE_SCHEMA = "doc_id long, url string, evidence double"


def score_docs(spark, data):
    docs = add_conflicting_columns(inline_table(spark, data, EVIDENCE_SCHEMA))
    return score_quality(docs, col("evidence"), *parse_host_and_path(col("url")))


def test_classifier_has_high_recall_on_held_out_documents(spark, large_sample):
    docs, labels = (
        read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(docs, labels.filter("doc_id % 3 > 0"))
    predictions = docs.select("doc_id", classifier.log_odds(docs).alias("log_odds"))
    held_out = predictions.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    recalls = held_out.groupBy("quality").agg(
        expr("avg(int(int(log_odds > 0) = quality))")
    )
    assert [recall > 0.85 for _, recall in recalls.collect()] == [True, True]


def test_neutral_document_follows_site_prior_weighted_by_sample_size(spark):
    rng = np.random.default_rng(0)
    beta_params = [(8, 1), (1, 3)] * 15
    sites = [
        (f"h{n}.example/{p}", rng.beta(*params), 40)
        for n, params in enumerate(beta_params)
        for p in "ab"
    ]
    sites += [
        ("good.example/a", 1, 200),
        ("spam.example/a", 0, 200),
        ("tiny.example/a", 0, 1),
    ]
    sites += [
        ("good.example/b", 1, 50),
        ("good.example/c", 1, 50),
        ("good.example/forum", 0, 50),
    ]
    data = [
        (None, f"https://www.{site}/page", 4.0 if rng.random() < good_rate else -4.0)
        for site, good_rate, size in sites
        for _ in range(size)
    ]
    probe_sites = (
        "spam.example/a",
        "good.example/forum",
        "tiny.example/a",
        "new.example/a",
    )
    probe_sites += ("GOOD.example/new", "good.example/a")
    data += [
        (doc_id, f"http://{site}/x?q=1", 0.0) for doc_id, site in enumerate(probe_sites)
    ]

    actual = rows(
        score_docs(spark, data).filter("doc_id IS NOT NULL"), "doc_id", "score"
    )

    spam, forum, tiny, unknown, new_path, good = (score for _, score in actual)
    assert spam < forum < 0.1 < unknown < new_path < good
    assert forum < tiny < unknown == pytest.approx(0.5)


def test_sampling_noise_between_sites_has_little_effect_on_scores(spark):
    rng = np.random.default_rng(1)
    data = [
        (n, f"http://h{n % 50}.example/p{n % 3}/", rng.normal(1, 2))
        for n in range(3000)
    ]
    assert score_docs(spark, data).filter("abs(score - text_score) > 0.03").isEmpty()


def test_priors_have_lower_mse_than_raw_or_pooled_means(spark):
    rng = np.random.default_rng(2)
    true_rates = rng.beta(4, 2, 400)
    is_good = rng.random((400, 5)) < true_rates[:, None]
    data = [
        (
            host if page == 0 else None,
            f"http://h{host}.example/",
            20.0 if good else -20.0,
        )
        for (host, page), good in np.ndenumerate(is_good)
    ]
    actual = rows(
        score_docs(spark, data).filter("doc_id IS NOT NULL"), "doc_id", "path_prior"
    )
    estimates = (np.array(actual)[:, 1], is_good[:, 1:].mean(axis=1), is_good.mean())
    shrunk_mse, raw_mse, pooled_mse = (
        np.mean((estimate - true_rates) ** 2) for estimate in estimates
    )
    assert shrunk_mse < 0.8 * min(raw_mse, pooled_mse)


def test_scores_every_edge_case_row(spark):
    data = [
        (None, None, None),
        (1, "no url", 900.0),
        (1, "no url", 900.0),
        (2, "", -900.0),
    ]
    actual = rows(score_docs(spark, data), "doc_id", "round(score, 6)")
    assert actual == [(None, 0.5), (1, 1), (1, 1), (2, 0)]
    assert score_docs(spark, []).isEmpty()


def test_classifier_handles_edge_case_texts_and_labels(spark):
    docs = create_docs_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, prose(1, 150_000)), (1, "again")]
    )
    label_rows = [(0, 0), (1, 1), (1, 0), (2, None), (None, 1)]
    labels = inline_table(spark, label_rows, "doc_id long, quality int")
    for train_labels in (labels, labels.limit(0)):
        predictions = docs.select(
            fit_quality_classifier(docs, train_labels).log_odds(docs)
        )
        assert np.isfinite(predictions.collect()).all()


def test_nan_evidence_does_not_propagate_to_scores(spark):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "array(2, double('NaN'), -2)[id] AS odds"
    )
    scores = score_quality(docs, col("odds"), host=lit("host"), path=col("doc_id"))
    assert rows(scores, "doc_id", "round(score, 2)") == [(0, 0.88), (1, 0.5), (2, 0.12)]
