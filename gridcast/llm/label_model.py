"""Generative label model that estimates the accuracies and correlations of labelling functions.

Given the latent class, each labelling function (LF) depends on at most one other, following a
Chow-Liu tree (1968) over the strongest correlations. This avoids double-counting correlated LFs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_EM_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``chances[lf, class, parent_vote, vote]`` holds the conditional probability tables; an
    independent LF is its own parent. ``accuracies`` is the precision of each LF's positive votes,
    and ``correlations`` holds the pairwise LF correlations conditional on the class.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of 0/1 votes."""
        log_ratios = self._evidence()[
            np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        return sigmoid(self._prior_odds() + log_ratios.sum(axis=1))

    def posterior_column(self, votes: Column) -> Column:
        """Return the posterior for a bitmask column in which bit ``n`` is the vote of LF ``n``."""
        log_odds = F.lit(self._prior_odds())
        for lf, (parent, log_ratios) in enumerate(
            zip(self.parents.tolist(), self._evidence())
        ):
            index = 2 * F.getbit(votes, F.lit(parent)) + F.getbit(votes, F.lit(lf))
            log_odds += F.lit(log_ratios.ravel().tolist())[index]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    def _evidence(self) -> np.ndarray:
        """Return log-likelihood ratios, zeroed where a positive vote would lower the posterior."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        return log_ratios * (log_ratios[:, :, 1:] > 0)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation maximisation on distinct rows of 0/1 votes and their counts.

    ``labels`` holds each row's class, or NaN if unlabelled. Labels are optional but anchor the fit.
    Without any, LFs that always fire together are indistinguishable from copies of a single LF.
    """
    posterior = np.where(np.isnan(labels), votes.any(axis=1), labels)
    for _ in range(_EM_ITERATIONS):
        model = _maximisation_step(votes, np.stack([1 - posterior, posterior]) * counts)
        previous = posterior
        posterior = np.where(np.isnan(labels), model.posterior(votes), labels)
        if np.allclose(previous, posterior, atol=1e-4):
            break
    return model


def _maximisation_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model parameters from rows weighted by ``weights[class]``."""
    lfs = np.arange(votes.shape[1])
    totals = weights.sum(axis=1)
    prior = (totals[1] + 0.1) / (totals.sum() + 1)
    priors = np.array([1 - prior, prior])
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lfs))
        .astype(float)
    )
    # Indexed as joint[class, lf_a, vote_a, lf_b, vote_b]. Additive smoothing is proportional to the
    # class priors, so an unobserved vote contributes no evidence.
    joint = (
        np.stack([one_hot.T * w @ one_hot for w in weights]) + priors[:, None, None] / 4
    )
    joint = joint.reshape(2, len(lfs), 2, len(lfs), 2)
    joint /= joint.sum(axis=(2, 4), keepdims=True)
    marginals = joint[:, lfs, :, lfs].sum(axis=3).transpose(1, 0, 2)
    independent = marginals[:, :, :, None, None] * marginals[:, None, None]

    mutual_info = np.tensordot(
        totals, (joint * np.log(joint / independent)).sum(axis=(2, 4)), 1
    )
    covariances = np.tensordot(priors, (joint - independent)[:, :, 1, :, 1], 1)
    std_devs = np.sqrt(priors @ marginals.prod(axis=2))
    # Penalise each dependency for its two extra parameters (Bayesian information criterion).
    parents = _maximum_spanning_forest(
        mutual_info * (covariances > 0) - np.log(totals.sum() + 2)
    )

    conditionals = joint[:, parents, :, lfs]
    conditionals[parents == lfs] = marginals.transpose(1, 0, 2)[parents == lfs, :, None]
    conditionals /= conditionals.sum(axis=3, keepdims=True)
    accuracies = prior * marginals[1, :, 1] / (priors @ marginals[:, :, 1])
    correlations = covariances / np.outer(std_devs, std_devs)
    return LabelModel(float(prior), parents, conditionals, accuracies, correlations)


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over edges with positive gain."""
    parents = np.arange(len(gains))
    best = np.zeros(len(gains))
    pending = np.ones(len(gains), bool)
    while pending.any():
        node = np.argmax(np.where(pending, best, -1))
        pending[node] = False
        improved = pending & (gains[node] > best)
        parents[improved], best[improved] = node, gains[node, improved]
    return parents
