"""Fitting routines that iterate until convergence, which Spark's array functions cannot express."""

import numpy as np

from curvecast.kernels.batches import without_float_warnings
from curvecast.settings import DescentSettings


@without_float_warnings
def descend(
    mean_xx: np.ndarray, mean_xy: np.ndarray, settings: DescentSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a batch of no-intercept linear models by gradient descent; return each one's status, step count and final weight.

    The gradient of the squared error is ``mean_xx * w - mean_xy``, so iterations never read the training examples.
    """
    weights = np.zeros(len(mean_xx))
    steps = np.zeros(len(mean_xx), dtype=np.int32)
    status = np.full(len(mean_xx), "max_steps", dtype=object)
    active = np.arange(len(mean_xx))
    for t in range(1, settings.max_steps + 1):
        w_old = weights[active]
        w_new = w_old - settings.step / np.sqrt(t) * (
            mean_xx[active] * w_old - mean_xy[active]
        )
        weights[active], steps[active] = w_new, t
        diverged = ~(abs(w_new) <= settings.max_weight)
        converged = (
            ~diverged
            & (t > 1)
            & (abs(w_new - w_old) < settings.tolerance * np.maximum(abs(w_new), 1))
        )
        status[active[diverged]], status[active[converged]] = "diverged", "converged"
        active = active[~(diverged | converged)]
        if not len(active):
            break
    return status, steps, weights


def fit_isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct x values and their non-decreasing least-squares fit, using pool adjacent violators (PAVA)."""
    knots, knot_indices = np.unique(x, return_inverse=True)
    totals, counts, widths = [], [], []
    for total, count in zip(
        np.bincount(knot_indices, y).tolist(), np.bincount(knot_indices).tolist()
    ):
        width = 1
        while totals and totals[-1] / counts[-1] > total / count:
            total = total + totals.pop()
            count = count + counts.pop()
            width = width + widths.pop()
        totals.append(total)
        counts.append(count)
        widths.append(width)
    return knots, np.repeat(np.divide(totals, counts), widths)
