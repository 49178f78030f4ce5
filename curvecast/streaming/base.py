"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curvecast.operators.skew import SkewAwareLookup
from curvecast.sinks.tables import Journal, KeyedTable, Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one folder and resumes from them."""

    output: Table | KeyedTable | Journal

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to :meth:`apply`."""
        return stream

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "main": self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_batch)
        }

    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""
        return self.output.read()

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the streaming queries with the given trigger. By default, micro-batches run back to back."""
        trigger = trigger or {"processingTime": "0 seconds"}
        return [
            writer.option("checkpointLocation", f"{self.folder}/offsets/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        if not self.output.exists():
            self.apply(self.spark.createDataFrame([], self.prepare(stream).schema))
        return self.result()

    def _apply_batch(self, batch: DataFrame, _batch_id: int) -> None:
        self.apply(batch)


class LookupJob(StreamJob):
    """A streaming job that joins each batch to a static lookup table loaded before the stream starts."""

    lookup: SkewAwareLookup

    @abstractmethod
    def load_lookup(self) -> SkewAwareLookup:
        """Compute or read the static lookup table."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        self.lookup = self.load_lookup()
        return super().start(stream, **trigger)
