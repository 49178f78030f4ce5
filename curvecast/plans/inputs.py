"""Readers for the data directory inputs shared by most analyses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.functions.values import to_utc_timestamp_ntz
from curvecast.operators.curves import build_feed_curves
from curvecast.operators.price_files import listed_tickers
from curvecast.operators.versions import current_documents
from curvecast.sources.tables import table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "price_bars")


def read_feed_before(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    return feed(spark, data_dir).filter(
        F.col("received_at") < to_utc_timestamp_ntz(cutoff)
    )


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "corporate_actions")


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "price_lines")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rec_requests")


def listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_tickers(table(spark, data_dir, "ticker_lines"))


def load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feed_curves(feed(spark, data_dir))


def read_published_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(table(spark, data_dir, "index_writes"))
