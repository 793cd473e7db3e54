"""Fit a sparse rule ensemble (RuleFit) to a bounded sample.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path in a set
of boosted trees is a candidate rule, and a lasso selects a sparse subset of them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.5
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 20, 1e-4


class Condition(NamedTuple):
    """A test of the statistic at index ``feature``: ``> threshold`` if ``above``, else ``<=``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: np.ndarray) -> np.ndarray:
    return np.all(
        [(features[:, c.feature] > c.threshold) == c.above for c in rule], axis=0
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain (reduction in squared error) and threshold of the best split."""
    sort_indices = np.argsort(values, kind="stable")
    values, num_rows = values[sort_indices], len(values)
    left_counts = np.arange(1, num_rows)
    gains = (
        np.cumsum(residuals[sort_indices] - residuals.mean())[:-1] ** 2
        * num_rows
        / (left_counts * (num_rows - left_counts))
    )
    gains[values[1:] == values[:-1]] = 0
    best_index = gains.argmax()
    return gains[best_index], float(values[best_index] + values[best_index + 1]) / 2


def _iter_tree_paths(
    features: np.ndarray, residuals: np.ndarray, depth: int, rng: np.random.Generator
) -> Iterator[Rule]:
    """Grow a regression tree, sampling half the features per node, and yield each leaf's path."""
    if depth and len(residuals) > 1:
        feature_subset = rng.permutation(features.shape[1])[::2].tolist()
        (gain, threshold), feature = max(
            (_find_best_split(features[:, f], residuals), f) for f in feature_subset
        )
        if gain > 1e-12:
            for above in (False, True):
                prefix = (Condition(feature, above, threshold),)
                mask = holds(prefix, features)
                subpaths = _iter_tree_paths(
                    features[mask], residuals[mask], depth - 1, rng
                )
                yield from (prefix + subpath for subpath in subpaths)
            return
    yield ()


def generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Return all node paths of boosted trees, keeping the shortest per set of matching rows."""
    rng = np.random.default_rng(seed)
    logits = np.zeros(len(labels))
    paths: set[Rule] = set()
    for _ in range(trees):
        residuals = labels - _sigmoid(logits)
        sample_mask = rng.random(len(labels)) < 0.5
        for leaf_path in filter(
            None,
            _iter_tree_paths(features[sample_mask], residuals[sample_mask], depth, rng),
        ):
            leaf_mask = holds(leaf_path, features)
            # The second derivative of the log loss is at most 1/4, so this is a safe Newton step.
            logits[leaf_mask] += _LEARNING_RATE * 4 * residuals[leaf_mask].mean()
            paths.update(leaf_path[:length] for length in range(1, len(leaf_path) + 1))
    longest_first = sorted(paths, key=lambda rule: (-len(rule), rule))
    rules_by_mask = {
        np.packbits(holds(rule, features)).tobytes(): rule for rule in longest_first
    }
    return sorted(rules_by_mask.values(), key=lambda rule: (len(rule), rule))


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights for boolean features by minimising the mean log loss plus L1 ``penalties``.

    Identical rows are aggregated, then each Newton step is solved by coordinate descent. Labels
    are smoothed with a pseudocount of 0.5 per class, which keeps the weights finite when all
    labels are the same.
    """
    packed_rows = np.ascontiguousarray(np.packbits(rule_matrix, axis=1))
    row_keys = packed_rows.view(f"V{packed_rows.shape[1]}").ravel()
    _, unique_indices, group_ids = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    design_matrix = rule_matrix[unique_indices].astype(np.float32)
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels + 0.5 / len(labels)) / (
        len(labels) + 1
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        previous_weights = weights.copy()
        probs = _sigmoid(design_matrix @ weights.astype(np.float32))
        gradient = (
            (sample_weights * probs - positive_weights).astype(np.float32)
            @ design_matrix
        ).astype(float)
        row_scales = np.sqrt(
            sample_weights * np.maximum(probs * (1 - probs), 1e-3), dtype=np.float32
        )
        scaled_design = design_matrix * row_scales[:, None]
        hessian = (scaled_design.T @ scaled_design).astype(float)
        for column in list(range(len(weights))) * _SWEEPS:
            unpenalised = weights[column] * hessian[column, column] - gradient[column]
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - penalties[column], 0
            )
            if step := soft_thresholded / hessian[column, column] - weights[column]:
                weights[column] += step
                gradient += step * hessian[column]
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights
