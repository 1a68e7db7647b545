"""A generative model that estimates label probabilities from noisy, correlated voters.

Votes are conditioned on a latent label. Each voter may also depend on one other voter, its parent
in a Chow-Liu tree (Chow and Liu, 1968), so correlated votes are not double-counted. The tree and
firing rates are fitted by expectation maximisation (EM) on counts of vote patterns.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_ITERATIONS = 100
# Prune weaker dependencies, which would explain away the agreement that identifies the label.
_MIN_CORRELATION = 0.3
# Pseudo-counts for a prior precision of 80% when a voter fires.
_PRIOR_FIRINGS = np.array([0.25, 1.0])


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[label, voter, parent_vote]`` is the probability that a voter fires. ``accuracies`` is
    P(label = 1 | voter fires). ``correlations`` holds each voter's correlation with its parent,
    conditional on the label. An independent voter is its own parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of boolean votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_joint_neg, log_joint_pos = np.log(self.prior)[:, None] + log_likelihood
        return np.exp(log_joint_pos - np.logaddexp(log_joint_neg, log_joint_pos))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(np.intp)


def _compute_dependencies(
    votes: np.ndarray, mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mutual information and correlation of each voter pair, given the label."""
    mutual_info, covariance = np.zeros((2, votes.shape[1], votes.shape[1]))
    for weights in mass[mass.sum(axis=1) > 0]:
        label_prob = weights.sum() / mass.sum()
        pattern_probs = weights / weights.sum()
        for left in (votes, ~votes):
            for right in (votes, ~votes):
                joint = (left.T * pattern_probs) @ right
                marginal_product = np.outer(pattern_probs @ left, pattern_probs @ right)
                mutual_info += (
                    label_prob
                    * joint
                    * np.log((joint + 1e-30) / (marginal_product + 1e-30))
                )
        covariance += label_prob * (joint - marginal_product)
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return mutual_info, covariance / np.outer(stddev, stddev)


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _run_m_step(votes: np.ndarray, mass: np.ndarray) -> LabelModel:
    mutual_info, correlations = _compute_dependencies(votes, mass)
    parents, voters = _build_max_spanning_tree(mutual_info), np.arange(votes.shape[1])
    parents = np.where(
        abs(correlations[voters, parents]) >= _MIN_CORRELATION, parents, voters
    )
    label_totals = mass.sum(axis=1) + 2
    vote_counts = mass @ votes + _PRIOR_FIRINGS[:, None]
    parent_mask = np.stack(
        [_get_parent_votes(votes, parents) == vote for vote in (0, 1)], axis=2
    )
    # Smooth towards the voter's marginal rate, which dominates when the parent rarely fires.
    marginal_rates = (vote_counts / label_totals[:, None])[:, :, None]
    successes, trials = (
        np.tensordot(mass, mask, 1)
        for mask in (parent_mask & votes[:, :, None], parent_mask)
    )
    return LabelModel(
        prior=label_totals / label_totals.sum(),
        parents=parents,
        rates=(successes + marginal_rates) / (trials + 1),
        accuracies=vote_counts[1] / vote_counts.sum(axis=0),
        correlations=correlations[voters, parents] * (parents != voters),
    )


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model on distinct vote patterns, each with a label (0, 1 or `UNKNOWN`) and a count.

    Labels are optional. Any labelled rows are upweighted to at least the total weight of the
    unlabelled rows, so that the latent label stays aligned with the observed labels.
    """
    known = labels != UNKNOWN
    labelled_weight = max(counts[~known].sum() / max(counts[known].sum(), 1), 1)
    weights = counts * np.where(known, labelled_weight, 1)
    posterior = np.where(votes.any(axis=1), 0.8, 0.02)
    for _ in range(_ITERATIONS):
        soft_labels = np.where(known, labels, posterior)
        model = _run_m_step(votes, np.stack([1 - soft_labels, soft_labels]) * weights)
        posterior = model.posterior(votes)
    return model
