"""Label models that estimate the accuracy of weak labelers from their agreement.

Both models are fitted by expectation-maximization (EM). They only need the count of each distinct
vote pattern. Spark computes these counts, and their size depends only on the labelers.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 30
UNLABELED_WEIGHT = 100


@dataclass(frozen=True)
class ReliabilityModel:
    """Label model in which labeler `j` is correct with probability `accuracies[j]`.

    Abstentions carry no information, which suits labelers that only apply to some item types.
    """

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes (1, -1 or 0)."""
        return sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


def fit_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float = 0.85, prior_weight: float = 20
) -> ReliabilityModel:
    """Fit labeler accuracies to distinct vote patterns and their counts, with a floor of 0.5."""
    model = ReliabilityModel(np.full(votes.shape[1], prior))
    for _ in range(ITERATIONS):
        n_positive = counts * model.posterior(votes)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        accuracies = (n_correct + prior * prior_weight) / (
            counts @ (votes != 0) + prior_weight
        )
        model = ReliabilityModel(np.clip(accuracies, 0.5, 0.99))
    return model


@dataclass(frozen=True)
class VoteTree:
    """Generative model in which each labeler depends on the true label and at most one labeler.

    `rates[label, parent_fired, j]` is the probability that labeler `j` fires, given the true label
    and whether `parents[j]` fired. A labeler without a parent points to itself. Modeling these
    dependencies avoids double-counting correlated labelers. `accuracies` holds the probability that
    each vote is correct, and `correlations` holds the class-conditional labeler correlations.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of labeler firing indicators."""
        rates = self.rates[
            :, _parent_fired(fired, self.parents), np.arange(len(self.parents))
        ]
        log_lik_negative, log_lik_positive = np.log(
            np.where(fired, rates, 1 - rates)
        ).sum(axis=2)
        prior_odds = self.positive_share / (1 - self.positive_share)
        return sigmoid(np.log(prior_odds) + log_lik_positive - log_lik_negative)


def fit_vote_tree(
    fired: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    vote_classes: np.ndarray,
    unlabeled_weight: float = UNLABELED_WEIGHT,
) -> VoteTree:
    """Fit a `VoteTree` to distinct firing patterns, their counts and `labels` (NaN if unlabeled).

    Labeler `j` votes for class `vote_classes[j]` (0 or 1) when it fires. The first pass assumes
    independent labelers. The second uses the tree of strongest correlations (Chow and Liu, 1968).

    If any rows are labeled, the total weight of unlabeled rows is capped at `unlabeled_weight` or a
    tenth of the labeled count, whichever is larger. Otherwise they would dominate and pull the
    classes away from the labels (Nigam, McCallum, Thrun and Mitchell, 2000). Pass infinity to
    weight all rows equally.
    """
    is_unlabeled = np.isnan(labels)
    if n_labeled := counts[~is_unlabeled].sum():
        scale = max(n_labeled / 10, unlabeled_weight) / max(
            counts[is_unlabeled].sum(), 1
        )
        counts = counts * np.where(is_unlabeled, min(scale, 1), 1)
    probs = sigmoid(2.0 * fired @ (2 * vote_classes - 1) - 1)
    parents = np.arange(len(vote_classes))
    for _ in range(2):
        for _ in range(ITERATIONS):
            probs = np.where(is_unlabeled, probs, labels)
            model = _maximization_step(
                fired, counts * np.stack([1 - probs, probs]), parents, vote_classes
            )
            probs = model.posterior(fired)
        parents = _maximum_spanning_tree(np.abs(model.correlations))
    return model


def _maximization_step(
    fired: np.ndarray,
    weights: np.ndarray,
    parents: np.ndarray,
    vote_classes: np.ndarray,
) -> VoteTree:
    """Run the M-step of EM, where `weights[label]` is each row's expected count for that label."""
    class_totals = weights.sum(axis=1, keepdims=True)
    fire_counts = weights @ fired
    prior_rates = np.where(np.arange(2)[:, None] == vote_classes, 0.3, 0.02)
    class_rates = (fire_counts + 2 * prior_rates) / (class_totals + 2)
    parent_masks = (_parent_fired(fired, parents) == state for state in range(2))
    rates = [
        (weights @ (fired & mask) + class_rates) / (weights @ mask + 1)
        for mask in parent_masks
    ]

    centered = fired - class_rates[:, None, :]
    covariance = np.einsum("tn,tni,tnj->ij", weights, centered, centered)
    std_devs = np.sqrt(np.diag(covariance) + 1)
    n_correct = fire_counts[vote_classes, np.arange(len(vote_classes))]
    return VoteTree(
        positive_share=(class_totals[1, 0] + 1) / (class_totals.sum() + 4),
        parents=parents,
        rates=np.clip(np.stack(rates, axis=1), 1e-9, 1 - 1e-9),
        accuracies=(n_correct + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std_devs, std_devs),
    )


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (fired[:, parents] & (parents != np.arange(len(parents)))).astype(np.intp)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree rooted at labeler 0."""
    parents = np.arange(len(edge_weights))
    in_tree = parents == 0
    while not in_tree.all():
        frontier_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -1)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
