"""A linear support vector machine for sparse features, with Platt scaling to calibrate its margins."""

import logging
from collections.abc import Callable

import numpy as np

_MAX_EPOCHS = 200
_GRADIENT_TOLERANCE = 0.05
_NEWTON_STEPS = 100


def dual_coordinate_descent(
    get_row: Callable[[int], tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss``.

    ``get_row`` returns a row's distinct column indices and their values. Each step solves for one row's dual variable
    exactly, and rows at a bound leave the active set until the others converge (Hsieh et al., "A Dual Coordinate
    Descent Method for Large-scale Linear SVM", 2008). A warning is logged if the solver does not converge.
    """
    rows = range(len(signs))
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in map(get_row, rows)]
    signs = signs.tolist()
    rng, active = np.random.default_rng(0), rows
    for _ in range(_MAX_EPOCHS):
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active).tolist():
            columns, values = get_row(row)
            gradient = signs[row] * (float(weights.take(columns) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[columns] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated_rows.append(row)
        if max_gradient < _GRADIENT_TOLERANCE and len(active) == len(rows):
            break
        active = updated_rows if max_gradient >= _GRADIENT_TOLERANCE else rows
    else:
        logging.getLogger(__name__).warning(
            "not converged after %d epochs: gradient %.3g", _MAX_EPOCHS, max_gradient
        )
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and offset so that ``sigmoid(slope * margin + offset)`` is the probability of label 1 (Platt, 1999).

    Weak L2 regularisation towards slope 2 and offset 0 ensures a solution even for small, separable or empty datasets.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ params).sum()
            - labels @ inputs @ params
            + (params - prior) @ (params - prior) / 2
        )

    params = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ params)
        gradient = inputs.T @ (probabilities - labels) + params - prior
        step = np.linalg.solve(
            inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2),
            gradient,
        )
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
