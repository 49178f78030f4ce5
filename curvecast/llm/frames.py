"""DataFrame and Arrow batch utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.llm.words import CHUNK_BYTES, slice_by_bytes

BATCH_BYTES = 4 * 2**20
TASK_BYTES = 128 * 2**20

Built = TypeVar("Built")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits narrow rows. With text columns it uses hundreds of MB of off-heap memory per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def estimate_shuffle_partitions(spark: SparkSession, shuffle_bytes: float) -> int:
    """Estimate the partition count for a shuffle of the given size, using the session's setting as the minimum."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(shuffle_bytes / TASK_BYTES),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for tasks that calls ``factory(*args)`` once per Python worker and caches the result."""
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], chunk_bytes)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    Duplicate ids are rare, so the ids are checked first and the texts are shuffled only if duplicates exist.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if not valid_docs.groupBy("doc_id").count().filter("count > 1").count():
        return valid_docs
    rows = valid_docs.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.col("row").cast("string")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string, and apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def hash_text(text: Column) -> Column:
    """Return a 128-bit hash of the text for equality comparisons."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in small chunks."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slice_by_bytes(texts)])

    return apply


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column ``key`` so that no group spans batches. Groups must be small."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def split_by_group_size(
    batches: Iterator[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Split batches sorted by numeric ``key`` into (complete groups of up to ``max_rows``, rows of larger groups)."""
    pending, oversized_key = [], []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        group_sizes = np.diff(
            np.flatnonzero(np.append(keys[1:] != keys[:-1], True)), prepend=-1
        )
        is_oversized = (group_sizes > max_rows).repeat(group_sizes) | np.isin(
            keys, oversized_key
        )
        oversized_key, num_ready = (
            (keys[-1:], len(rows))
            if is_oversized[-1]
            else ([], len(rows) - group_sizes[-1])
        )
        pending, rows, is_oversized = (
            [rows[num_ready:]],
            rows[:num_ready],
            is_oversized[:num_ready],
        )
        yield rows.filter(~is_oversized), rows.filter(is_oversized)
    yield from ((rows, rows[:0]) for rows in pending)
