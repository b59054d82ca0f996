"""A histogram-based gradient boosting classifier with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

N_TREES = 100
DEPTH = 4
LEARNING_RATE = 0.15
BINS = 64
L2_PENALTY = 1.0
# Subsample features per tree so that the model uses several signals of low quality instead of one dominant feature.
FEATURE_SHARE = 0.5


@dataclass(frozen=True)
class BoostedClassifier:
    """An ensemble of complete binary trees, stored one per row in heap order: node i has children 2i + 1 and 2i + 2.

    An example goes to the right child if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over examples and trees, one level per step."""
        trees = np.arange(len(self.features))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(examples), len(trees)), np.int32)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(examples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaf_values[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_boosted_classifier(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = N_TREES,
    depth: int = DEPTH,
    seed: int = 0,
) -> BoostedClassifier:
    """Fit by Newton boosting with logistic loss on quantile-binned features. Empty input gives a constant 0.5 model."""
    n_examples, n_features = examples.shape
    prior = float(np.log((labels.sum() + 1) / (n_examples - labels.sum() + 1)))
    shape = (n_trees, 2**depth - 1)
    model = BoostedClassifier(
        prior,
        np.zeros(shape, np.int32),
        np.full(shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )
    if not n_examples:
        return model
    bin_edges = np.quantile(examples, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, examples.T, strict=True)]
    )
    log_odds = np.full(n_examples, prior)
    rng = np.random.default_rng(seed)
    for tree in range(n_trees):
        probs = sigmoid(log_odds)
        gradients, hessians = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(n_features)[
            : max(round(FEATURE_SHARE * n_features), 1)
        ]
        nodes = np.zeros(n_examples, np.int64)
        for level in range(depth):
            best_idx, last_left_bin, gains = _find_best_splits(
                bins[feature_subset], nodes, 2**level, gradients, hessians
            )
            features = feature_subset[best_idx]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            thresholds = np.where(gains > 0, bin_edges[features, last_left_bin], np.inf)
            model.features[tree, level_slice], model.thresholds[tree, level_slice] = (
                features,
                thresholds,
            )
            nodes = 2 * nodes + (
                examples[np.arange(n_examples), features[nodes]] > thresholds[nodes]
            )
        leaf_sums = [
            np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
        ]
        model.leaf_values[tree] = (
            -LEARNING_RATE * leaf_sums[0] / (leaf_sums[1] + L2_PENALTY)
        )
        log_odds += model.leaf_values[tree, nodes]
    return model


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature index, the left child's last bin and the gain."""
    flat_bins = nodes * BINS + bins

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * BINS).reshape(n_nodes, BINS)
            for indices in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + L2_PENALTY)

    cumulative = np.stack(
        [build_cumulative_histograms(gradients), build_cumulative_histograms(hessians)]
    )
    left = cumulative[..., :-1]
    total = cumulative[..., -1:]
    gains = (score_leaf(left) + score_leaf(total - left) - score_leaf(total)).reshape(
        n_nodes, -1
    )
    return *np.divmod(gains.argmax(axis=1), BINS - 1), gains.max(axis=1)
