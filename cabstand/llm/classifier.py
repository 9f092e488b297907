"""Logistic regression text classifier, trained on a bounded sample and applied on the executors.

The features are a few caller-defined dense features plus a binary bag of words, hashed into a
fixed number of buckets. Targets may be probabilities (soft labels).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, exp, xxhash64

from cabstand.llm.batches import pack, make_struct_array, apply_text_udf, unpack
from cabstand.llm.tables import Store
from cabstand.llm.words import Words, distinct, hash_strings

# Maps a batch of texts to a dense feature matrix (one row per text) and the tokenized words.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, Words]]

MAX_EXAMPLES = 10_000

_NUM_HASH_BUCKETS = 1 << 15
_EXAMPLES_PER_BATCH = 500
_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Inputs:
    """A batch's dense features and flattened word buckets, with ``sizes[i]`` buckets for text i."""

    measures: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, measure: FeatureExtractor, texts: pa.Array) -> "Inputs":
        """Extract features from ``texts``, prepending a constant 1 as the intercept feature."""
        features, words = measure(texts)
        buckets = (hash_strings(words.vocabulary) % _NUM_HASH_BUCKETS).astype(np.int64)[
            words.ids
        ]
        rows, buckets = np.divmod(
            distinct(words.rows * _NUM_HASH_BUCKETS + buckets), _NUM_HASH_BUCKETS
        )
        features = np.column_stack([np.ones(len(texts)), features])
        return cls(
            features, buckets.astype(np.uint16), np.bincount(rows, minlength=len(texts))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's log-odds, with its bag-of-words vector L2-normalized."""
        cum_weights = np.append(0, np.cumsum(weights[self.buckets]))[
            np.cumsum(self.sizes)
        ]
        word_scores = np.diff(cum_weights, prepend=0) / np.sqrt(
            np.maximum(self.sizes, 1)
        )
        return word_scores + self.measures @ weights[_NUM_HASH_BUCKETS:]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the sum of the feature vectors, each weighted by its prediction error."""
        word_grads = np.repeat(errors / np.sqrt(np.maximum(self.sizes, 1)), self.sizes)
        return np.append(
            np.bincount(self.buckets, word_grads, _NUM_HASH_BUCKETS),
            errors @ self.measures,
        )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. ``weights`` covers the word buckets first, then the dense features."""

    measure: FeatureExtractor
    weights: np.ndarray

    @classmethod
    def fit(
        cls, measure: FeatureExtractor, examples: DataFrame, ridge: float = 1.0
    ) -> "TextClassifier":
        """Fit ``target`` on a :func:`sample`. With no examples, every text gets probability 0.5."""
        schema = "measures binary, buckets binary"
        inputs = apply_text_udf(examples, partial(_pack_inputs, measure), schema).alias(
            "inputs"
        )
        # Features are extracted in parallel; sorting afterwards makes the fit deterministic.
        table = examples.select("target", inputs).select("target", "inputs.*").toArrow()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        parts = [
            _unpack_examples(batch)
            for batch in table.to_batches(_EXAMPLES_PER_BATCH)
            if len(batch)
        ]
        n_features = (
            _NUM_HASH_BUCKETS + Inputs.of(measure, pa.array([""])).measures.shape[1]
        )
        return cls(
            measure,
            _minimize(partial(_loss_and_gradient, parts, ridge), np.zeros(n_features)),
        )

    def log_odds(self, docs: DataFrame) -> Column:
        """Return the predicted log-odds for the ``text`` column."""
        return apply_text_udf(docs, self._apply, "double")

    def _apply(self, texts: pa.Array) -> pa.Array:
        return pa.array(Inputs.of(self.measure, texts).times(self.weights).round(9))


def sample(
    docs: DataFrame, targets: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, with their ``text`` and ``target``.

    ``targets`` has columns ``doc_id`` and ``target``; its rows with nulls are dropped. For
    duplicate ids, targets are averaged and the minimum text is kept. Only the sampled ids and
    their targets are broadcast.
    """
    mean_targets = targets.dropna().groupBy("doc_id").agg(avg("target").alias("target"))
    sampled_targets = mean_targets.orderBy(xxhash64("doc_id")).limit(max_examples)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_targets), "doc_id"
    )
    return store(
        sampled_docs.groupBy("doc_id", "target").agg(F.min("text").alias("text"))
    )


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(-log_odds))


def _pack_inputs(measure: FeatureExtractor, texts: pa.Array) -> pa.Array:
    inputs = Inputs.of(measure, texts)
    widths = np.full(len(texts), inputs.measures.shape[1])
    return make_struct_array(
        measures=pack(inputs.measures.ravel(), widths),
        buckets=pack(inputs.buckets, inputs.sizes),
    )


def _unpack_examples(batch: pa.RecordBatch) -> tuple[Inputs, np.ndarray]:
    features = unpack(batch["measures"], np.float64)[0].reshape(len(batch), -1)
    return (
        Inputs(features, *unpack(batch["buckets"], np.uint16)),
        batch["target"].to_numpy(),
    )


def _loss_and_gradient(
    parts: list[tuple[Inputs, np.ndarray]], ridge: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss with a ridge (L2) penalty, and its gradient."""
    loss = ridge * weights @ weights / 2
    gradient = ridge * weights
    for inputs, targets in parts:
        log_odds = inputs.times(weights)
        softplus = np.logaddexp(0, log_odds)
        loss += (softplus - targets * log_odds).sum()
        gradient += inputs.gradient(np.exp(log_odds - softplus) - targets)
    return loss, gradient


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step = -_times_inverse_hessian(gradient, history)
        if -gradient @ step < 1e-6 * (1 + loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params


def _times_inverse_hessian(vector: np.ndarray, history: list) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
