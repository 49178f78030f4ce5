"""Price forecasts and similar-ticker recommendations for daily stock bars, on Spark."""

import sys

from pyspark import cloudpickle

from curvecast.settings import (
    DescentSettings,
    ForecastSettings,
    RecommendSettings,
    TreeSettings,
)

__all__ = ["DescentSettings", "ForecastSettings", "RecommendSettings", "TreeSettings"]

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
