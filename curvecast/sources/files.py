"""Readers for text inputs: the ticker list, folders of per-ticker files and bulk exports."""

import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.filesystem import HadoopPath
from curvecast.functions.text import PRICE_FILE_SUFFIX, file_name_to_ticker
from curvecast.operators.skew import SkewAwareLookup
from curvecast.session import checkpoint
from curvecast.sinks.files import NAME_TABLE, NAME_TABLE_SCHEMA
from curvecast.sources.tables import DOC_FIELDS

WHOLE_FILE_BYTES = 4 * 2**20

_LINES_PER_BATCH = 10_000

# Prefix of every action line in a bulk file. JSON strings escape their quotes, so no document body contains it.
_ACTION_START = '{"index":'


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV file into one ``ticker`` row per line that has a symbol, keeping duplicates.

    Quotes are treated as literal characters, spaces are preserved and extra fields are ignored.
    """
    # The parser strips a byte order mark from the first line it sees, so prepend an empty field to every line.
    fields = F.from_csv(
        F.concat(F.lit(","), "value"), "nothing string, ticker string", {"quote": ""}
    )
    return spark.read.text(path).select(fields["ticker"].alias("ticker")).dropna()


def _decoded_file_name() -> Column:
    """Return the file name as it appears on the file system. Spark reports it URI-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _extract_whole_file_lines(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(
        F.regexp_replace("value", r"\r\n?", "\n"), r"\A\x{FEFF}|\n\z", ""
    )
    # Spark assumes a 4 MB open cost per file when planning partitions, which leaves price file tasks almost empty.
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // 16,
    )
    named_files = files.withColumn("file_name", _decoded_file_name()).coalesce(
        num_partitions
    )
    return named_files.select(
        "file_name", F.posexplode(F.split(text, "\n")).alias("line_no", "line_text")
    )


def _number_split_lines(records: DataFrame) -> DataFrame:
    """Number each line by its position in its input split plus the line count of the file's preceding splits."""
    split_key = ["file_name", "split_start"]
    lines = checkpoint(
        records.select(
            _decoded_file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - F.col("n_lines")
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("n_lines"), F.min("read_no").alias("first_read_no"))
        .select(*split_key, (lines_before - F.col("first_read_no")).alias("shift"))
    )
    return lines.join(offsets, split_key).selectExpr(
        "file_name", "int(read_no + shift) AS line_no", "line_text"
    )


def _read_hidden_file_lines(
    folder: HadoopPath, spark: SparkSession, file_names: list[str]
) -> DataFrame:
    """Stream hidden files directly in tasks, since Spark's readers skip names starting with a dot or underscore."""
    files = folder.for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with io.TextIOWrapper(files.open(name), "utf-8-sig", "replace") as file:
                lines = (
                    (name, line_no, line.removesuffix("\n"))
                    for line_no, line in enumerate(file)
                )
                while rows := list(itertools.islice(lines, _LINES_PER_BATCH)):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*rows))),
                        ["file_name", "line_no", "line_text"],
                    )

    listing = spark.createDataFrame(pa.table({"file_name": file_names}))
    lines = listing.mapInArrow(
        read_partition, "file_name string, line_no bigint, line_text string"
    )
    return lines.withColumn("line_no", F.col("line_no").cast("int"))


def read_lines(
    spark: SparkSession,
    folder: str,
    suffix: str = PRICE_FILE_SUFFIX,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a folder's files ending in ``suffix`` as rows of ``file_name``, zero-based ``line_no`` and ``line_text``.

    Small files are read whole and need no shuffle. Larger ones are read in parallel splits, so that no file
    has to fit into one task. File names are used as is unless an export's name table overrides them.
    """
    size = F.col("_metadata.file_size")
    pattern = f"*{suffix}"
    location = HadoopPath(spark, folder)
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    lines = _extract_whole_file_lines(files.filter(size.between(1, whole_file_bytes)))
    if files.filter(size > whole_file_bytes).rdd.getNumPartitions():
        large_file_lines = spark.read.text(folder, pathGlobFilter=pattern).filter(
            size > whole_file_bytes
        )
        lines = lines.union(_number_split_lines(large_file_lines))
    if hidden_files := [
        name
        for name in location.matches("[._]*", only_files=True)
        if name.endswith(suffix)
    ]:
        lines = lines.union(_read_hidden_file_lines(location, spark, hidden_files))
    if not location.has(NAME_TABLE):
        return lines
    name_lookup = SkewAwareLookup(
        spark.read.schema(NAME_TABLE_SCHEMA).parquet(f"{folder}/{NAME_TABLE}"),
        "file_name",
    )
    joined = name_lookup.attach_to(lines, "line_no")
    return joined.select(
        F.coalesce("true_name", "file_name").alias("file_name"), "line_no", "line_text"
    )


def read_ticker_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Parse ``<ticker>.csv`` files into ``ticker``, ``line_no`` and the columns of ``schema``, skipping headers."""
    parsed = (
        read_lines(spark, folder)
        .filter("line_no > 0")
        .withColumn("fields", F.from_csv("line_text", schema))
    )
    return parsed.select(
        file_name_to_ticker("file_name").alias("ticker"), "line_no", "fields.*"
    )


def read_bulk_files(
    spark: SparkSession, folder: str, schema: str = f"ticker string, {DOC_FIELDS}"
) -> DataFrame:
    """Read newline-delimited bulk files as ``index_name``, ``doc_key`` and a ``body`` parsed with ``schema``.

    The action prefix is the record delimiter, which keeps an action with its body across split boundaries.
    """
    lines = F.split(F.concat(F.lit(_ACTION_START), "value"), "\n")
    return (
        spark.read.text(folder, lineSep=_ACTION_START)
        .filter(F.col("value") != "")
        .select(
            F.from_json(lines[0], "index struct<_index string, _id string>")[
                "index"
            ].alias("action"),
            F.from_json(lines[1], schema).alias("body"),
        )
        .select(
            F.col("action._index").alias("index_name"),
            F.col("action._id").alias("doc_key"),
            "body",
        )
    )


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder sender's forecast documents as one row per batch: ``doc_type``, ``batch_no`` and ``docs``."""
    lines = F.split(F.rtrim("value", F.lit("\n")), "\n")
    bodies = F.filter(lines, lambda _, index: index % 2 == 1)
    return spark.read.text(folder, wholetext=True).select(
        F.from_json(lines[0], "index struct<_type string>")["index"]["_type"].alias(
            "doc_type"
        ),
        F.regexp_extract("_metadata.file_name", r"(\d+)\.json$", 1)
        .cast("int")
        .alias("batch_no"),
        F.transform(bodies, lambda body: F.from_json(body, DOC_FIELDS)).alias("docs"),
    )
