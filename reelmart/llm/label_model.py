"""A generative label model that combines votes from noisy labelling functions (LFs) into binary label probabilities.

Given the label, each LF depends on at most one other, and these dependencies form a tree (Chow and Liu, 1968).
Highly correlated LFs therefore count roughly once. Accuracies, tree and labels are estimated jointly by
expectation-maximisation, using only the frequency of each vote pattern.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ITERATIONS = 100
_SMOOTHING = 0.5
# Weaker dependencies are pruned, since they would explain away agreement that is really due to the label.
_MIN_CORRELATION = 0.15


class LabelModel(NamedTuple):
    """A fitted label model. ``joint[y, i, j, a, b]`` is ``P(LF i votes a, LF j votes b | label y)``.

    An LF votes 1 to flag a row and 0 to abstain. An LF that depends on no other is its own parent.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """The fraction of rows that each LF flags, per label."""
        return self.joint[:, :, 0, 1, :].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that a row it flags has label 1."""
        return self.prior[1] * self.rates[1] / (self.prior @ self.rates)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        covariance = (
            self.joint[..., 1, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        std = np.sqrt(self.prior @ (self.rates * (1 - self.rates)))
        return np.tensordot(self.prior, covariance, 1) / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_joint = np.log(self.prior)[:, None] + np.zeros(len(votes))
        for lf, parent in enumerate(self.parents):
            table = self.joint[:, lf, parent]
            if parent == lf:
                log_joint += np.log(table.sum(axis=2))[:, votes[:, lf]]
            else:
                log_joint += np.log(table / table.sum(axis=1, keepdims=True))[
                    :, votes[:, lf], votes[:, parent]
                ]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns weighted by ``counts``. ``labels`` holds each pattern's label, or NaN if unknown.

    For an unlabelled row, the labels of rows with the same votes outweigh the model's own posterior. Otherwise the
    many unlabelled rows could bias the latent label towards whatever else the LFs agree on.
    """
    one_hot = np.eye(2)[votes]
    lf_ids = np.arange(votes.shape[1])
    soft_labels = np.where(
        np.isnan(labels), 1 - 0.99 * 0.3 ** votes.sum(axis=1), labels
    )
    pattern_ids = np.unique(votes, axis=0, return_inverse=True)[1].ravel()
    num_positive, num_labelled = (
        np.bincount(pattern_ids, counts * mask)[pattern_ids]
        for mask in (labels == 1, labels >= 0)
    )
    for _ in range(_ITERATIONS):
        weights = counts * np.stack((1 - soft_labels, soft_labels))
        prior = (weights.sum(axis=1) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
        pair_counts = np.einsum(
            "yn,nia,njb->yijab", weights, one_hot, one_hot, optimize=True
        ) + _prior_pseudocounts(len(lf_ids))
        joint = pair_counts / pair_counts.sum(axis=(3, 4), keepdims=True)
        model = LabelModel(prior, joint, _maximum_spanning_tree(prior, joint))
        is_dependent = (
            np.abs(model.correlations[lf_ids, model.parents]) >= _MIN_CORRELATION
        )
        model = model._replace(parents=np.where(is_dependent, model.parents, lf_ids))
        soft_labels = np.where(
            np.isnan(labels),
            (num_positive + model.posterior(votes)) / (num_labelled + 1),
            labels,
        )
    return model


def _prior_pseudocounts(num_lfs: int) -> np.ndarray:
    """Return pseudocounts worth one row per label, so a flag from an LF that never fired in training favours label 1."""
    vote_probs = np.array([[0.999, 0.001], [0.6, 0.4]])
    return np.broadcast_to(
        (vote_probs[:, :, None] * vote_probs[:, None, :])[:, None, None],
        (2, num_lfs, num_lfs, 2, 2),
    )


def _maximum_spanning_tree(prior: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the tree that maximises conditional mutual information, using Prim's algorithm."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info = np.tensordot(
        prior, (joint * np.log(joint / marginal_product)).sum(axis=(3, 4)), 1
    )
    parents = np.full(len(mutual_info), -1)
    parents[0] = 0
    while (unvisited := parents < 0).any():
        cut_weights = np.where(np.outer(unvisited, ~unvisited), mutual_info, -np.inf)
        lf, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[lf] = parent
    return parents
