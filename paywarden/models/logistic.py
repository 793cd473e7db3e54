"""Ridge logistic regression on counts that Spark has already aggregated."""

import numpy as np

_TOLERANCE = 1e-10
_MAX_STEPS = 200


def fit_logistic(
    features: np.ndarray,
    payment_counts: np.ndarray,
    fraud_counts: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimise mean log loss + ``penalty`` * sum(weights ** 2).

    Row ``i`` of ``features`` represents ``payment_counts[i]`` payments, of which
    ``fraud_counts[i]`` are fraudulent. Both classes must be present. Newton steps are damped to
    prevent overshooting when the classes are almost separable.
    """
    design = np.column_stack([np.ones(len(features)), features])
    payment_share = payment_counts / payment_counts.sum()
    fraud_share = fraud_counts / payment_counts.sum()
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    weights[0] = np.log(
        fraud_counts.sum() / (payment_counts.sum() - fraud_counts.sum())
    )
    for _ in range(_MAX_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (payment_share * probability - fraud_share) + ridge @ weights
        )
        hessian = (
            design.T * (payment_share * probability * (1 - probability))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < _TOLERANCE:
            return float(weights[0]), weights[1:]
    raise ArithmeticError("logistic regression did not converge")
