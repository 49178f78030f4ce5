"""Streaming ingestion of price file lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curvecast.operators.price_files import (
    get_invalid_lines,
    validate_lines,
    get_valid_lines,
)
from curvecast.sinks.tables import KeyedTable
from curvecast.streaming.base import StreamJob


class PriceFileLoader(StreamJob):
    """Append valid lines to ``<folder>/prices`` and invalid ones to ``<folder>/quarantine``; track status per ticker.

    Lines are never duplicated or corrected, so Spark's exactly-once file sink is sufficient for the two plain
    Parquet tables, and the status is a streaming aggregate with one small state row per ticker.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = KeyedTable(spark, f"{folder}/status", ["ticker"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = F.col("verdict") == "good"
        valid_date = F.when(is_valid, F.col("trade_date"))
        last_close_order = F.when(is_valid, F.struct("trade_date", -F.col("line_no")))
        return (
            validate_lines(stream)
            .groupBy("ticker")
            .agg(
                F.count_if(is_valid).alias("n_good"),
                F.count_if(~F.col("verdict").isin("good", "ignored")).alias("n_bad"),
                F.min(valid_date).alias("first_date"),
                F.max(valid_date).alias("last_date"),
                F.max_by("close_price", last_close_order).alias("last_close"),
            )
        )

    def apply(self, batch: DataFrame) -> None:
        self.output.upsert(batch)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        validated = validate_lines(stream)
        outputs = {
            "prices": get_valid_lines(validated),
            "quarantine": get_invalid_lines(validated),
        }
        return super().writers(stream) | {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in outputs.items()
        }
