"""Plain Python reference implementations of the library's Spark computations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from hangarcast.learning.tree import DecisionTree, Node


def trace_decision_path(tree: DecisionTree, features: Sequence[float]) -> list[Node]:
    """Return the nodes on a feature vector's decision path, from root to leaf."""
    path = [tree.nodes[min(tree.nodes)]]
    while (node := path[-1]).left_id in tree.nodes:
        value = features[node.feature_index - 1]
        goes_left = (
            value in node.left_values if node.left_values else value <= node.threshold
        )
        path.append(tree.nodes[node.left_id if goes_left else node.right_id])
    return path


def mean_recall(pairs: Iterable[Sequence[float]]) -> float:
    """Compute mean class recall (balanced accuracy) from (label, prediction) pairs."""
    labels, predictions = np.array(list(pairs), dtype=float).T
    return (predictions[labels == 1].mean() + 1 - predictions[labels == 0].mean()) / 2


def compute_auc(pairs: Iterable[Sequence[float]]) -> float:
    """Compute ROC AUC from (label, score) pairs by pairwise comparison; ties count as half."""
    labels, scores = np.array(list(pairs), dtype=float).T
    comparisons = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return (comparisons.mean() + 1) / 2


def confusion(pairs: Iterable[Sequence]) -> tuple[int, ...]:
    """Return the confusion matrix counts (TP, FP, TN, FN) for (label, prediction) pairs."""
    outcomes = list(map(tuple, pairs))
    return tuple(map(outcomes.count, [(1, 1), (0, 1), (0, 0), (1, 0)]))
