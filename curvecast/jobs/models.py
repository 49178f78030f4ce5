"""Model persistence: save all four regressors, and refit linear models incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.arrays import hash_arrays
from curvecast.operators.examples import with_examples
from curvecast.operators.linear import with_weight
from curvecast.operators.models import explode_models, with_models
from curvecast.operators.series import SERIES_ARRAYS, skipped, filter_usable
from curvecast.settings import ForecastSettings
from curvecast.sinks.recent_bars import RecentBars
from curvecast.sinks.tables import KeyedTable, Table
from curvecast.sinks.taken_bars import ProcessedBarIds


def save_models(
    examples: DataFrame, path: str, settings: ForecastSettings = ForecastSettings()
) -> None:
    """Train the four regressors and store them as plain rows keyed by ticker and model."""
    Table(examples.sparkSession, path).replace(
        explode_models(with_models(examples, settings))
    )


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load the rows most recently written by :func:`save_models`."""
    return Table(spark, path).read()


class LinearModelStore:
    """Stores one linear model per ticker, refitted only when a bar in its window has changed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ForecastSettings = ForecastSettings(),
    ):
        self._taken = ProcessedBarIds(spark, f"{folder}/taken")
        self._windows = RecentBars(spark, f"{folder}/windows", settings)
        self._lines = KeyedTable(spark, f"{folder}/lines", ["ticker"])
        self._settings = settings

    def read(self) -> DataFrame:
        """Return each model's ``ticker``, ``weight`` and the ``fingerprint`` of the bars it was fitted on."""
        return self._lines.read()

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Apply all unprocessed feed rows, regardless of arrival time, and return all models.

        Rows are marked as processed only after the models are stored, so an interrupted refresh is safe to retry.
        """
        with self._taken.take(feed) as new_bars:
            if not (self._lines.exists() and new_bars.isEmpty()):
                self._merge(self._windows.update(new_bars))
        return self.read()

    def _merge(self, updated_series: DataFrame) -> None:
        changed = updated_series.withColumn(
            "fingerprint", F.when(F.col("fault").isNull(), hash_arrays(*SERIES_ARRAYS))
        )
        if self._lines.exists():
            stored_fingerprints = self.read().select(
                "ticker", F.col("fingerprint").alias("fitted_on")
            )
            changed = changed.join(stored_fingerprints, "ticker", "left").filter(
                "fingerprint IS DISTINCT FROM fitted_on"
            )
        models = with_weight(
            with_examples(filter_usable(changed), self._settings), self._settings
        )
        self._lines.upsert(
            models.select("ticker", "weight", "fingerprint"),
            skipped(changed).select("ticker"),
        )


def diff_linear_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report how each ticker's model changed between two snapshots of a :class:`LinearModelStore`."""
    action = (
        F.when(F.col("old.fingerprint").isNull(), "added")
        .when(F.col("new.fingerprint").isNull(), "removed")
        .when(F.col("old.fingerprint") != F.col("new.fingerprint"), "refit")
        .otherwise("unchanged")
    )
    joined = (
        old.alias("old")
        .join(new.alias("new"), "ticker", "full")
        .withColumn("action", action)
    )
    return joined.selectExpr(
        "ticker", "action", "old.weight AS old_weight", "new.weight AS new_weight"
    )
