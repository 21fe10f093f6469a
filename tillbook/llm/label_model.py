"""Generative label model that combines noisy labelling function votes into a label probability.

Each labelling function (LF) either fires or abstains. Given the latent label, each LF depends on
one parent, and these dependencies form the maximum-likelihood tree (Chow and Liu, 1968). Highly
correlated LFs therefore count as roughly one. The model is fitted by expectation maximisation
(EM) on the distinct vote patterns and their counts, so its cost does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 50
# Prior probability that an LF fires given label 0 and label 1, each worth one pseudo-observation.
_PRIOR_VOTE_PROBS = np.array([0.02, 0.5])


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the tree-structured label model.

    `firing[label, lf, parent_vote]` is the probability that an LF fires given the label and its
    parent's vote. `accuracies` holds each LF's precision, P(label = 1 | LF fires). The first LF is
    the root of the tree and has no parent.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the binary matrix `votes`."""
        vote_probs = self.firing[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(
            axis=2
        )
        log_odds = (
            log_likelihoods[1]
            - log_likelihoods[0]
            + np.log(self.prior / (1 - self.prior))
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to the patterns in `votes`, weighted by `counts`. Unknown `labels` are NaN.

    Labelled rows are optional. If present, their total weight is at least that of all unlabelled
    rows, which keeps the latent label from drifting to an unrelated feature of the votes.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    counts = np.where(is_labelled, counts * labelled_weight, counts)
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    for _ in range(_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        model = _run_m_step(votes, counts * np.stack([1 - posterior, posterior]))
        posterior = model.posterior(votes)
    return model


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the most likely model given each vote pattern's weight under each label."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * len(lf_ids))
    joint_counts = ((one_hot.T * weights[:, None]) @ one_hot).reshape(
        2, len(lf_ids), 2, len(lf_ids), 2
    )
    label_totals = weights.sum(axis=1)
    vote_counts = weights @ votes
    parents = _maximum_spanning_tree(_mutual_information(joint_counts))

    marginals = (vote_counts + _PRIOR_VOTE_PROBS[:, None]) / (label_totals[:, None] + 1)
    edge_counts = joint_counts[:, parents, :, lf_ids, :].swapaxes(0, 1)
    vote_probs = (edge_counts[..., 1] + marginals[..., None]) / (
        edge_counts.sum(axis=3) + 1
    )
    vote_probs[:, 0] = marginals[:, :1]
    precisions = (vote_counts[1] + _PRIOR_VOTE_PROBS[1]) / (
        vote_counts.sum(axis=0) + _PRIOR_VOTE_PROBS.sum()
    )
    prior = (label_totals[1] + 1) / (label_totals.sum() + 2)
    return LabelModel(prior, parents, vote_probs.clip(1e-12, 1 - 1e-12), precisions)


def _mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Compute the unnormalised mutual information of each pair of LFs, conditioned on the label.

    `joint_counts` is indexed by `[label, lf_i, vote_i, lf_j, vote_j]`.
    """
    joint_counts = joint_counts + 1e-9
    marginal_i = joint_counts.sum(axis=4, keepdims=True)
    marginal_j = joint_counts.sum(axis=2, keepdims=True)
    expected_counts = (
        marginal_i * marginal_j / joint_counts.sum(axis=(2, 4), keepdims=True)
    )
    return (joint_counts * np.log(joint_counts / expected_counts)).sum(axis=(0, 2, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    is_in_tree = np.arange(len(edge_weights)) == 0
    while not is_in_tree.all():
        frontier_weights = np.where(
            np.outer(is_in_tree, ~is_in_tree), edge_weights, -np.inf
        )
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], is_in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents])
