"""Weak supervision: train a classifier from noisy labeler votes, without manual labels.

All functions operate on *patterns*: the distinct combinations of votes and features, each with its
corpus-wide count. These are sufficient statistics, and their number does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

from specsift.llm.logistic import fit_logistic

VOTES = (-1, 0, 1)
# Prior vote probabilities for a false candidate (first row) and a true candidate (second row).
_PRIOR_VOTE_PROBS = np.array([[0.30, 0.60, 0.10], [0.01, 0.49, 0.50]])
# Weight of the prior, as a pseudo-count of candidates per class.
_PRIOR_STRENGTH = 4.0
_TOLERANCE = 1e-6
_RIDGE = 0.01


@dataclass(frozen=True, eq=False)
class LabelModel:
    """``reliabilities[labeler, true_class]`` holds the probabilities of the three :data:`VOTES`."""

    reliabilities: np.ndarray
    posteriors: np.ndarray


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run Dawid-Skene (1979) expectation-maximisation until the posteriors converge.

    Candidates with no positive vote are treated as false, which prevents label switching. Labelers
    that always abstain are ignored.
    """
    one_hot = (votes[:, :, None] == VOTES) & votes.any(axis=0)[:, None]
    has_positive_vote = (votes > 0).any(axis=1)
    reliabilities = np.tile(_PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1))
    class_sizes, prev_posteriors = np.ones(2), None
    while True:
        joint = class_sizes * np.exp(
            np.einsum("plv,ltv->pt", one_hot, np.log(reliabilities))
        )
        posteriors = has_positive_vote * joint[:, 1] / joint.sum(axis=1)
        if (
            prev_posteriors is not None
            and np.abs(posteriors - prev_posteriors).max() < _TOLERANCE
        ):
            return LabelModel(reliabilities, posteriors)
        expected = counts[:, None] * np.column_stack([1 - posteriors, posteriors])
        class_sizes = expected.sum(axis=0) + _PRIOR_STRENGTH
        prev_posteriors = posteriors
        vote_counts = (
            np.einsum("plv,pt->ltv", one_hot, expected)
            + _PRIOR_STRENGTH * _PRIOR_VOTE_PROBS
        )
        reliabilities = vote_counts / class_sizes[:, None]


def fit_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to the label model's posteriors.

    The order is: intercept, each labeler's positive vote, each labeler's negative vote, features.
    """
    inputs = np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, features])
    return fit_logistic(
        inputs, estimate_reliabilities(votes, counts).posteriors, _RIDGE, counts
    )
