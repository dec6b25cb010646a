"""A generative label model for voters (labelling functions) that flag a document or abstain.

Each document has a latent label. Given the label, each vote depends on one other vote, following
the tree of strongest dependencies (Chow and Liu, 1968), so correlated voters are not counted twice.
Expectation maximisation fits the tree and the conditional probabilities to vote pattern counts.
Based on Ratner et al., "Data Programming" (2016).
"""

from dataclasses import dataclass

import numpy as np

# Pseudocounts of (abstain, flag) for each label. The prior assumes that a voter is accurate until
# the data show otherwise.
_PRIOR_COUNTS = np.array([[1.0, 0.001], [0.9, 0.1]])


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree. The root, voter 0, is its own parent."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _conditional_mutual_information(pair_counts: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each pair of votes, conditioned on the label."""
    pair_counts = pair_counts + 1e-12
    marginal_x = pair_counts.sum(axis=4, keepdims=True)
    marginal_y = pair_counts.sum(axis=3, keepdims=True)
    expected_counts = (
        marginal_x * marginal_y / pair_counts.sum(axis=(3, 4), keepdims=True)
    )
    return (pair_counts * np.log(pair_counts / expected_counts)).sum(
        axis=(0, 3, 4)
    ) / pair_counts[:, 0, 0].sum()


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `accuracies` is the probability that each voter's flag is correct. `dependence` measures pairwise
    correlation beyond what the label explains. `log_rates` is indexed by label, voter, parent's vote
    and own vote.
    """

    log_priors: np.ndarray
    parents: np.ndarray
    log_rates: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        log_likelihoods = self.log_rates[
            :, np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        log_joint_neg, log_joint_pos = self.log_priors[:, None] + log_likelihoods.sum(
            axis=2
        )
        return np.exp(-np.logaddexp(0, log_joint_neg - log_joint_pos))


def _m_step(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    num_voters = votes.shape[1]
    voters = np.arange(votes.shape[1])
    weights_by_label = np.array([1 - posteriors, posteriors]) * weights
    one_hot = np.hstack([1 - votes, votes]).astype(np.float64)
    cooccurrences = np.array(
        [one_hot.T * label_weights @ one_hot for label_weights in weights_by_label]
    )
    # Axes: (label, voter i, voter j, vote i, vote j).
    pair_counts = cooccurrences.reshape(2, 2, num_voters, 2, num_voters).transpose(
        0, 2, 4, 1, 3
    )

    dependence = _conditional_mutual_information(pair_counts)
    parents = _maximum_spanning_tree(dependence)
    marginal_counts = (
        pair_counts[:, voters, voters].sum(axis=2) + _PRIOR_COUNTS[:, None]
    )
    marginal_probs = marginal_counts / marginal_counts.sum(axis=2, keepdims=True)
    conditional_counts = pair_counts[:, parents, voters] + marginal_probs[:, :, None]
    conditional_counts[:, 0] = marginal_counts[:, 0, None]
    return LabelModel(
        log_priors=np.log(weights_by_label.sum(axis=1) + _PRIOR_COUNTS[1]),
        parents=parents,
        log_rates=np.log(
            conditional_counts / conditional_counts.sum(axis=3, keepdims=True)
        ),
        accuracies=marginal_counts[1, :, 1] / marginal_counts[:, :, 1].sum(axis=0),
        dependence=dependence,
    )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    max_iterations: int = 1000,
) -> LabelModel:
    """Fit the model to vote patterns with frequencies `counts`. Unknown `labels` are NaN.

    Known labels are optional. They stay fixed and are weighted at least as heavily as all unlabelled
    rows combined, which aligns the latent label with their meaning.
    """
    has_label = ~np.isnan(labels)
    label_weight = max(1, counts[~has_label].sum() / max(counts[has_label].sum(), 1))
    weights = counts * np.where(has_label, label_weight, 1)
    posteriors = 1 - 0.25 ** votes.sum(axis=1)
    for _ in range(max_iterations):
        model = _m_step(votes, weights, np.where(has_label, labels, posteriors))
        previous_posteriors = posteriors
        posteriors = model.posteriors(votes)
        if np.allclose(previous_posteriors, posteriors, rtol=0, atol=1e-5):
            break
    return model
