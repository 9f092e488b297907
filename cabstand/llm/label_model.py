"""Generative label model that combines noisy, correlated votes into a single probability.

Each voter (labeling function) either fires on a document or abstains, at rates that depend on the
document's latent class. Voters that use the same words are also correlated within a class, so
treating them as independent would double-count their evidence. Each voter may therefore depend on
one parent, chosen by a Chow-Liu tree over class-conditional mutual information (Friedman et al.,
1997). The tree and rates are fitted by expectation maximization (EM) on the counts of distinct
vote patterns.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-5

# Weight of a labeled document relative to an unlabeled one. Without upweighting, unlabeled data can
# pull a small subgroup of class 1 (e.g. one language) into class 0, whose tree fits it better.
_LABEL_WEIGHT = 20

# Smoothing pseudocount: each rate is estimated with this many extra documents at its prior rate.
_PRIOR_DOCUMENTS = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``rates[c, j, v]`` is the probability that voter j fires given class c and parent vote v. The
    root is its own parent and ignores v. ``accuracies[j]`` is the precision of voter j for class 1,
    and ``correlations`` holds the within-class correlations between votes.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model to binary vote patterns with frequencies ``counts``.

        Unknown labels are NaN, and all labels may be unknown; known ones anchor the classes. The
        initial probability of class 1 rises with the number of votes but is never exactly 0 or 1,
        because EM could not recover from a hard initial assignment.
        """
        probs = 0.99 - 0.98 * 0.75 ** votes.sum(axis=1)
        weights = counts * np.where(np.isnan(labels), 1, _LABEL_WEIGHT)
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), probs, labels)
            model = cls._most_likely(
                votes.astype(float), weights * [1 - soft_labels, soft_labels]
            )
            prev_probs, probs = probs, model.posterior(votes)
            if (
                counts @ np.abs(probs - prev_probs)
                <= _CONVERGENCE_TOLERANCE * counts.sum()
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        log_odds = self.evidence[voters, votes[:, self.parents], votes].sum(axis=1)
        return np.exp(-np.logaddexp(0, -log_odds - self.prior_log_odds))

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds of class 1."""
        return float(np.log(self.prior / (1 - self.prior)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of each vote, indexed by ``[voter, parent_vote, vote]``."""
        log_probs = np.log(np.stack([1 - self.rates, self.rates], axis=-1))
        return log_probs[1] - log_probs[0]

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model from ``weights[c]``, the pattern counts in class c."""
        class_sizes = weights.sum(axis=1)
        n_fired = weights @ votes
        n_ij = np.array(
            [votes.T @ (votes * class_weights[:, None]) for class_weights in weights]
        )
        n_i = n_fired[:, :, None]
        n_j = n_fired[:, None, :]
        n_total = class_sizes[:, None, None]
        # joint_counts[a, b, c, i, j] counts the documents of class c where i votes a and j votes b.
        joint_counts = np.array(
            [[n_total - n_i - n_j + n_ij, n_j - n_ij], [n_i - n_ij, n_ij]]
        )
        joint_counts = joint_counts.clip(0)
        parents = _maximum_spanning_tree(_conditional_mutual_information(joint_counts))
        voters = np.arange(len(parents))

        marginal_rates = _smoothed_rate(n_fired.sum(axis=0), class_sizes.sum(), 0.5)
        class_rates = _smoothed_rate(n_fired, class_sizes[:, None], marginal_rates)
        edge_counts = joint_counts[:, :, :, parents, voters]
        rates = _smoothed_rate(edge_counts[:, 1], edge_counts.sum(axis=1), class_rates)
        rates = np.where(parents == voters, class_rates, rates).transpose(1, 2, 0)

        scatter_matrix = (n_ij - n_i * n_j / np.maximum(n_total, 1e-12)).sum(axis=0)
        scale = np.sqrt(np.maximum(scatter_matrix.diagonal(), 1e-12))
        prior = float(_smoothed_rate(class_sizes[1], class_sizes.sum(), 0.5))
        accuracies = _smoothed_rate(n_fired[1], n_fired.sum(axis=0), prior)
        return cls(
            prior, parents, rates, accuracies, scatter_matrix / np.outer(scale, scale)
        )


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)


def _conditional_mutual_information(counts: np.ndarray) -> np.ndarray:
    """Return each voter pair's mutual information given the class, scaled by the document count."""
    counts = counts + 1e-12
    expected_counts = (
        counts.sum(axis=1)[:, None] * counts.sum(axis=0) / counts.sum(axis=(0, 1))
    )
    return (counts * np.log(counts / expected_counts)).sum(axis=(0, 1, 2))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
