"""Batch and streaming readers for the Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from curvecast.filesystem import HadoopPath

DOC_FIELDS = (
    "date string, trueprice double, predictprice double, regressionmodel string"
)

# Timestamps are UTC and stored without a time zone, so results do not depend on the session time zone.
SCHEMAS = {
    "price_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, received_at timestamp_ntz"
    ),
    "price_lines": "file_name string, line_no int, line_text string",
    "ticker_lines": "line_id bigint, line_text string",
    "rec_requests": "request_id bigint, requested_at timestamp_ntz, visitor_id bigint, q string",
    "watch_targets": "watch_id bigint, ticker string, window_len int, shortlist_len int",
    "index_writes": (
        "write_id bigint, index_name string, doc_type string, doc_no int, "
        f"doc struct<{DOC_FIELDS}>, written_at timestamp_ntz"
    ),
    "corporate_actions": (
        "action_id bigint, ticker string, ex_date date, kind string, new_shares int, old_shares int, "
        "cash_amount double, status string, announced_at timestamp_ntz"
    ),
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with the schema of table ``name``."""
    if HadoopPath(spark, path).is_file():
        # The file stream source requires a folder or a glob, so pass a single file as a glob matching only its name.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, where each table is stored as ``<name>.parquet``."""
    return read_table(spark, name, f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream."""
    return read_stream(spark, name, f"{data_dir}/{name}.parquet")
