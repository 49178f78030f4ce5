"""Streaming jobs that consume the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.operators.audience import HOUR_KEY, classify_requests, listing_lookup
from curvecast.operators.recommend import answer, build_response_table
from curvecast.operators.skew import SkewAwareLookup
from curvecast.settings import RecommendSettings
from curvecast.sinks.tables import Journal, Table
from curvecast.streaming.base import LookupJob


class RequestResponder(LookupJob):
    """Write one response per request. All tickers' peers are precomputed at startup, so a batch needs only a lookup."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        curves: DataFrame,
        settings: RecommendSettings = RecommendSettings(),
    ):
        super().__init__(spark, folder)
        self.output = Journal(spark, f"{folder}/answers", "request_id")
        self._curves, self._settings = curves, settings

    def load_lookup(self) -> SkewAwareLookup:
        responses = build_response_table(self._curves, self._settings)
        return SkewAwareLookup(
            Table(self.spark, f"{self.folder}/peers").replace(responses), "q"
        )

    def apply(self, batch: DataFrame) -> None:
        self.output.append(
            answer(self.output.unseen(batch), self.lookup, "no_service").drop("q")
        )


def _sum_request_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOUR_KEY).agg(F.sum("n_requests").alias("n_requests"))


class RequestCounts(LookupJob):
    """Count requests per hour, status and listed symbol, deduplicating them with a journal of request ids."""

    def __init__(self, spark: SparkSession, folder: str, listed_tickers: DataFrame):
        super().__init__(spark, folder)
        self.output = Table(
            spark, f"{folder}/counts", _sum_request_counts, keys=HOUR_KEY
        )
        self._counted = Journal(spark, f"{folder}/counted", "request_id")
        self._listed = listed_tickers

    def load_lookup(self) -> SkewAwareLookup:
        return listing_lookup(self._listed)

    def apply(self, batch: DataFrame) -> None:
        self._counted.append(
            classify_requests(self._counted.unseen(batch), self.lookup)
        )
        self.output.follow(
            self._counted,
            lambda df: _sum_request_counts(df.withColumn("n_requests", F.lit(1))),
        )
