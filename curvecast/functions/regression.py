"""Expressions that fit linear models, apply stored models and compute error metrics.

A single-feature tree is a step function: n ascending split thresholds (``cuts``) and n + 1 ``leaf_values``.
Any weighted sum of such trees is also a step function. Every model is therefore stored as
``weight * x + step(x)``, where linear models have no thresholds and tree models have zero weight.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvecast.functions.arrays import dot, map_with, subtract, sum_of_squares
from curvecast.functions.values import ColumnOrName, divide_or_zero


def slope_through_origin(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the slope of the least-squares fit with no intercept, or 0 if every x is 0."""
    return divide_or_zero(dot(x, y), sum_of_squares(x))


def rmse(predictions: ColumnOrName, labels: ColumnOrName) -> Column:
    """Return the root mean squared error between two equal-length arrays."""
    return F.sqrt(
        F.try_divide(sum_of_squares(subtract(predictions, labels)), F.size(labels))
    )


def step_value(x: Column, tree: Column) -> Column:
    """Return the leaf value for ``x``. A value equal to a split threshold falls in the left interval."""
    return F.get(
        tree["leaf_values"],
        F.size(F.filter(tree["cuts"], lambda threshold: threshold < x)),
    )


def model_value(x: Column, model: Column) -> Column:
    return model["weight"] * x + step_value(x, model)


def predict(x: ColumnOrName, model: ColumnOrName) -> Column:
    """Return the model's prediction for each element of the array ``x``."""
    return map_with(x, model, model_value)


def argmin_error(errors: ColumnOrName) -> Column:
    """Return the 0-based index of the minimum error, taking the first on ties. NaN sorts after every number."""
    indexed_errors = F.transform(
        errors, lambda error, i: F.struct(error.alias("error"), i.alias("position"))
    )
    return F.array_min(indexed_errors)["position"]
