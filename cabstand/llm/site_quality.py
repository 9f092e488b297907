"""Score document quality by combining classifier output with host and path priors.

The model is hierarchical: each host's rate of good documents varies around the corpus rate, and
each path's rate varies around its host's. The variances are estimated from the corpus by the method
of moments and set the strength of each level's Beta prior, so small sites are shrunk toward their
parent while large sites are dominated by their own data. A document's posterior odds are the
classifier's likelihood ratio times the prior odds from the site's other documents. Estimates are
leave-one-out at each level, so no document is counted twice.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    nanvl,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    zeroifnull,
)

from cabstand.llm.batches import as_bytes, byte_lengths
from cabstand.llm.classifier import MAX_EXAMPLES, TextClassifier, probability, sample
from cabstand.llm.quality_rules import count_repeated_words
from cabstand.llm.tables import materialize_for_application, working_tables
from cabstand.llm.words import Words
from cabstand.operators.joins import join_aggregate

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "".join(mark for mark in string.punctuation if mark not in _PROSE_PUNCTUATION),
    "\n",
)
_SHORT_WORD_BYTES = 3

# Scale ratio features so the ridge penalty does not shrink them more than the other features.
_SHARE_SCALE = 5

# Prior strength is a pseudo-count of at least 1. This cap also applies when groups do not differ.
_MAX_PRIOR_STRENGTH = 1e12


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Train a classifier on text statistics and words from ``labels`` (``doc_id``, ``quality``).

    Uses at most ``max_examples`` documents. Null labels are ignored, and multiple labels for the
    same id are averaged.
    """
    targets = labels.selectExpr("doc_id", "double(quality) AS target")
    with working_tables(docs.sparkSession) as store:
        return TextClassifier.fit(
            _extract_text_features, sample(docs, targets, max_examples, store)
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory, or null if unparseable."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, log_odds: Column, host: Column, path: Column
) -> DataFrame:
    """Return each row's ``doc_id``, quality probability ``score`` and the score's components.

    ``log_odds`` is the text-only evidence, such as a classifier's output, and ``text_score`` is the
    corresponding probability. ``host_prior`` is the rate of good documents estimated from the
    host's other paths, and ``path_prior`` updates it with the path's other documents.

    A null host or path is treated as an empty string, and null or NaN log-odds as 0. Ids do not
    affect scoring and may be null or duplicated; each row counts as one document of its site. Other
    columns are ignored, and empty input returns no rows.
    """
    text_scores = materialize_for_application(
        docs.select(
            "doc_id",
            coalesce(host.cast("string"), lit("")).alias("host"),
            coalesce(path.cast("string"), lit("")).alias("path"),
            nanvl(zeroifnull(log_odds.cast("double")), lit(0.0)).alias("log_odds"),
        )
    ).withColumn("text_score", probability(col("log_odds")))
    path_stats = materialize_for_application(_aggregate_by_path(text_scores))
    corpus_rate, host_strength, path_strength = _estimate_priors(path_stats)
    priors = materialize_for_application(
        _with_host_priors(path_stats, corpus_rate, host_strength, path_strength)
    )
    path_prior = expr(
        "(good - text_score + strength * host_prior) / (n - 1 + strength)"
    )
    site_adjustment = _log_odds(path_prior) - _log_odds(lit(corpus_rate))
    return text_scores.join(priors, ["host", "path"]).select(
        "doc_id",
        probability(col("log_odds") + site_adjustment).alias("score"),
        "text_score",
        "host_prior",
        path_prior.alias("path_prior"),
    )


def _aggregate_by_path(text_scores: DataFrame) -> DataFrame:
    """Compute the total and expected good document counts for each path and its host."""
    score = col("text_score")
    path_stats = text_scores.groupBy("host", "path").agg(
        count("*").cast("double").alias("n"),
        F.sum(score).alias("good"),
        F.sum(score * score).alias("squares"),
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    return join_aggregate(path_stats, host_stats, "host")


def _estimate_priors(path_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the host and path prior strengths.

    A nested ANOVA decomposes score variance into between-host, between-path and within-path
    components. Each prior's strength, in documents, is the within-path variance divided by the
    variance at that prior's level.
    """
    sums = path_stats.selectExpr(
        "sum(n) AS n",
        "sum(good) AS good",
        "count(*) AS n_paths",
        "round(sum(n / host_n)) AS n_hosts",
        "sum(squares) AS by_document",
        "sum(good * good / n) AS by_path",
        "sum(good * host_good / host_n) AS by_host",
        "sum(n * n) AS path_sizes",
        "sum(n * host_n) AS host_sizes",
        "sum(n * n / host_n) AS path_shares",
    ).first()
    if not sums.n:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH
    within_var = _variance(sums.by_document - sums.by_path, sums.n - sums.n_paths)
    path_var = _variance(
        sums.by_path - sums.by_host - (sums.n_paths - sums.n_hosts) * within_var,
        sums.n - sums.path_shares,
    )
    sampling_noise = (sums.n_hosts - 1) * within_var
    sampling_noise += (sums.path_shares - sums.path_sizes / sums.n) * path_var
    host_var = _variance(
        sums.by_host - sums.good**2 / sums.n - sampling_noise,
        sums.n - sums.host_sizes / sums.n,
    )
    host_strength, path_strength = (
        (
            min(max(within_var / between_var, 1.0), _MAX_PRIOR_STRENGTH)
            if between_var
            else _MAX_PRIOR_STRENGTH
        )
        for between_var in (host_var, path_var)
    )
    return (sums.good + 1) / (sums.n + 2), host_strength, path_strength


def _with_host_priors(
    path_stats: DataFrame,
    corpus_rate: float,
    host_strength: float,
    path_strength: float,
) -> DataFrame:
    """Add each path's Beta prior (mean and ``strength``), estimated from its host's other paths.

    Regardless of size, a path contributes at most ``path_strength`` effective documents to its
    host's estimate. The remaining uncertainty about the host reduces the path's prior strength.
    """
    weighted = path_stats.withColumn("weight", 1 / (1 / col("n") + 1 / path_strength))
    host_stats = weighted.groupBy("host").agg(
        F.sum("weight").alias("all_weight"),
        expr("sum(weight * good / n)").alias("all_good"),
    )
    effective_n = expr("all_weight - weight") + host_strength
    effective_good = expr("all_good - weight * good / n") + host_strength * corpus_rate
    prior = {
        "host_prior": effective_good / effective_n,
        "strength": 1 / (1 / effective_n + 1 / path_strength),
    }
    return join_aggregate(weighted, host_stats, "host").withColumns(prior)


def _variance(sum_of_squares: float, dof: float) -> float:
    return max(sum_of_squares, 0.0) / dof if dof > 0.5 else 0.0


def _log_odds(prob: Column) -> Column:
    clipped = least(greatest(prob, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Return language-independent features and the tokenized words.

    The features distinguish prose from lists, repetitive text and all-caps text.
    """
    raw = as_bytes(texts)
    words = Words.of(pc.ascii_lower(texts))
    lengths = byte_lengths(texts)
    word_lengths = byte_lengths(words.vocabulary)
    n_words = np.maximum(words.counts(), 1)
    rows, _, counts = words.frequencies()
    max_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_freq, rows, counts)
    byte_ratios = (
        (lengths - [len(text.translate(None, byte_class)) for text in raw])
        / np.maximum(lengths, 1)
        for byte_class in map(str.encode, _BYTE_CLASSES)
    )
    n_short = words.totals(word_lengths <= _SHORT_WORD_BYTES)
    word_ratios = (
        n / n_words
        for n in (count_repeated_words(words), np.maximum(max_freq - 1, 0), n_short)
    )
    repetition = 1 - np.log1p(np.bincount(rows, minlength=len(texts))) / np.log1p(
        n_words
    )
    ratio_features = _SHARE_SCALE * np.column_stack(
        [*byte_ratios, *word_ratios, repetition]
    )
    length_features = (
        np.log1p(n_words) / 5,
        np.log1p(words.totals(word_lengths) / n_words),
    )
    return np.column_stack([ratio_features, *length_features]), words
