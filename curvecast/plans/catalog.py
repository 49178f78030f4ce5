"""Registry of all named analyses."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curvecast.plans import (
    forecasts,
    prices,
    recommendations,
    search_index,
    strategies,
    streams,
)

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        forecasts,
        recommendations,
        strategies,
        prices,
        search_index,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
