"""Track which feed rows a job has processed.

A high-water mark on time or sequence number would miss late-arriving rows, so the full set of ids is stored.
Ids are sequence numbers, so a bitmap needs only about one bit per row.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvecast.operators.skew import SkewAwareLookup
from curvecast.session import checkpoint
from curvecast.sinks.tables import Table


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word_no").agg(F.bit_or("bits").alias("bits"))


class ProcessedBarIds:
    """A bitmap of processed ``bar_id`` values, stored as 64-bit words."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _merge_bitmap_words, keys=["word_no"])

    @contextmanager
    def take(self, feed: DataFrame) -> Iterator[DataFrame]:
        """Yield the unprocessed rows of ``feed`` and mark them as processed if the block exits without an error.

        Only the id column is scanned in full; the other columns are read only within the range of the new ids.
        """
        bitmap_columns = {
            "word_no": F.shiftright("bar_id", 6),
            "bits": F.expr("shiftleft(1L, int(bar_id & 63))"),
        }
        indexed_feed = feed.withColumns(bitmap_columns)
        new_words = _merge_bitmap_words(indexed_feed)
        if self._table.exists():
            joined = new_words.join(
                self._table.read().withColumnRenamed("bits", "taken"), "word_no", "left"
            )
            new_words = joined.selectExpr(
                "word_no", "bits & ~coalesce(taken, 0) AS bits"
            ).filter("bits <> 0")
        new_words = checkpoint(new_words)
        min_id, max_id = new_words.agg(
            F.min("word_no") * 64, F.max("word_no") * 64 + 63
        ).first()
        if min_id is None:
            yield feed.limit(0)
            return
        in_range = indexed_feed.filter(F.col("bar_id").between(min_id, max_id))
        matched = SkewAwareLookup(
            new_words.withColumnRenamed("bits", "fresh"), "word_no"
        ).attach_to(in_range, "bar_id", "inner")
        yield matched.filter("bits & fresh <> 0").select(*feed.columns)
        self._table.add(new_words)
