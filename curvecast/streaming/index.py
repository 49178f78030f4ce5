"""Streaming jobs that consume search index writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.text import (
    ticker_to_file_name,
    parse_date,
    file_name_to_ticker,
)
from curvecast.operators.documents import errors_by_ticker
from curvecast.operators.versions import (
    BAR_KEY,
    DOCUMENT_KEY,
    current_bars,
    current_documents,
)
from curvecast.session import checkpoint
from curvecast.sinks.tables import Journal, KeyedTable, Table
from curvecast.streaming.base import StreamJob


def _merge_document_versions(documents: DataFrame) -> DataFrame:
    return documents.groupBy(*DOCUMENT_KEY).agg(
        F.max("write_id").alias("write_id"),
        F.sum("version").alias("version"),
        F.max_by("doc", "write_id").alias("doc"),
    )


class IndexUpserts(StreamJob):
    """Upsert a stream of writes into the index. The highest ``write_id`` wins; ``version`` counts writes per key."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = Table(
            spark, f"{folder}/index", _merge_document_versions, keys=DOCUMENT_KEY
        )
        self._applied = Journal(spark, f"{folder}/writes", "write_id")

    def apply(self, batch: DataFrame) -> None:
        self._applied.append(self._applied.unseen(batch))
        self.output.follow(
            self._applied,
            lambda df: _merge_document_versions(df.withColumn("version", F.lit(1))),
        )

    def result(self) -> DataFrame:
        return self.output.read().select(*DOCUMENT_KEY, "write_id", "version", "doc.*")


class ForecastErrors(StreamJob):
    """Maintain the error of each ticker's published forecasts as documents and bars change.

    A stream-stream join cannot retract the contribution of an overwritten document or a corrected bar,
    so both sides are persisted and errors are recomputed for the tickers affected by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = KeyedTable(spark, f"{folder}/errors", ["index_name", "ticker"])
        self._documents = Table(
            spark, f"{folder}/documents", current_documents, "doc_type", DOCUMENT_KEY
        )
        self._bars = Table(spark, f"{folder}/bars", current_bars, "ticker", BAR_KEY)

    @staticmethod
    def interleave(writes: DataFrame, feed: DataFrame) -> DataFrame:
        """Union the two streams into this job's input, so that a single checkpoint tracks the offsets of both."""
        return writes.select(*DOCUMENT_KEY, "write_id", "doc").unionByName(
            feed.select(*BAR_KEY, "bar_id", "open_price", "close_price"),
            allowMissingColumns=True,
        )

    def apply(self, batch: DataFrame) -> None:
        writes = batch.filter(F.col("write_id").isNotNull()).select(
            *DOCUMENT_KEY, "write_id", "doc"
        )
        feed = batch.filter(F.col("bar_id").isNotNull()).select(
            *BAR_KEY, "bar_id", "open_price", "close_price"
        )
        new_documents = self._documents.add(current_documents(writes))
        new_bars = self._bars.add(current_bars(feed))
        affected = (
            new_documents.select("doc_type")
            .union(new_bars.select(ticker_to_file_name("ticker")))
            .distinct()
        )
        documents = checkpoint(self._documents.read(only=affected))
        bars = self._bars.read(
            only=documents.select(
                file_name_to_ticker("doc_type").alias("ticker")
            ).distinct()
        )
        # Documents cover only recent months, so a date filter avoids reading most of the bar history.
        doc_date = parse_date(F.col("doc.date"))
        in_date_range = F.col("trade_date").between(
            *documents.agg(F.min(doc_date), F.max(doc_date)).first()
        )
        self.output.upsert(errors_by_ticker(documents, bars.filter(in_date_range)))

    def result(self) -> DataFrame:
        return self.output.read().filter("n_docs > 0")
