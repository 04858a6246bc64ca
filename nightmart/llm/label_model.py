"""A generative label model for noisy, correlated labelling functions (LFs).

Given the latent class, each LF depends on at most one other. The dependencies are the strong edges of the
tree that maximises conditional mutual information (Chow and Liu, 1968), so correlated LFs are not
double-counted. Expectation-maximisation fits the edges and rates to the counts of distinct vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_ITERATIONS = 25
_PSEUDO_COUNT = 0.1
# Weaker dependencies are pruned because they would explain away the agreement that identifies the class.
_MIN_CORRELATION = 0.4


@dataclass(frozen=True)
class LabelModel:
    """A binary label model with tree-structured dependencies between labelling functions.

    ``joint[c, i, j, a, b]`` is the probability that LF i votes a and LF j votes b, given class c.
    ``parents`` holds the index of the LF that each one depends on; an independent LF is its own parent.
    """

    class_shares: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        """Fit the model to distinct rows of ``votes``, their ``counts``, and ``labels`` of 0, 1 or NaN.

        Known labels are held fixed, and their total weight is at least that of all unlabelled rows. If no
        labels are known, ``initial_probs``, the initial estimate for each row, determines which class is positive.
        """
        is_labelled = ~np.isnan(labels)
        n_known = counts[is_labelled].sum()
        n_unknown = counts[~is_labelled].sum()
        weights = counts * np.where(
            is_labelled | (not 0 < n_known < n_unknown), 1, n_known / max(n_unknown, 1)
        )
        positive_probs = initial_probs
        for _ in range(_ITERATIONS):
            positive_probs = np.where(is_labelled, labels, positive_probs)
            model = cls._most_likely(
                votes,
                np.stack([weights * (1 - positive_probs), weights * positive_probs]),
            )
            positive_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        votes = votes.astype(int)
        parent_joint = self.joint[:, lf_indices, self.parents]
        conditional = parent_joint / parent_joint.sum(axis=2, keepdims=True)
        is_independent = self.parents == lf_indices
        conditional[:, is_independent] = parent_joint[:, is_independent].sum(
            axis=3, keepdims=True
        )
        log_ratio = np.log(conditional[1] / conditional[0])[
            lf_indices, votes, votes[:, self.parents]
        ].sum(axis=1)
        return sigmoid(np.log(self.class_shares[1] / self.class_shares[0]) + log_ratio)

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires, with one row per class."""
        return np.diagonal(self.joint[..., 1, :].sum(axis=-1), axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of the positive class given that it fires."""
        return (
            self.class_shares[1]
            * self.firing_rates[1]
            / (self.class_shares @ self.firing_rates)
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the class."""
        rates = self.firing_rates
        covariance = np.tensordot(
            self.class_shares,
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :],
            1,
        )
        stddev = np.sqrt(self.class_shares @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)

    @classmethod
    def _most_likely(cls, votes: np.ndarray, class_weights: np.ndarray) -> LabelModel:
        n_lfs = votes.shape[1]
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * n_lfs)
            .astype(float)
        )
        counts = (
            np.stack([(one_hot.T * weights) @ one_hot for weights in class_weights])
            + _PSEUDO_COUNT
        )
        counts = counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
        totals = counts[:, 0, 0].sum(axis=(1, 2))
        joint = counts / totals[:, None, None, None, None]
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = (counts * np.log(joint / marginal_product)).sum(axis=(0, 3, 4))
        tree = cls(totals / totals.sum(), joint, _maximum_spanning_tree(mutual_info))
        lf_indices = np.arange(n_lfs)
        is_strong = (
            np.abs(tree.correlations[lf_indices, tree.parents]) >= _MIN_CORRELATION
        )
        return replace(tree, parents=np.where(is_strong, tree.parents, lf_indices))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm. Node 0 is the root."""
    nodes = np.arange(len(weights))
    parents = np.zeros(len(nodes), int)
    is_unvisited = nodes > 0
    while is_unvisited.any():
        next_node = np.argmax(np.where(is_unvisited, weights[nodes, parents], -np.inf))
        is_unvisited[next_node] = False
        parents[is_unvisited & (weights[:, next_node] > weights[nodes, parents])] = (
            next_node
        )
    return parents
