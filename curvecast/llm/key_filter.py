"""A blocked Bloom filter of 64-bit hashes, built with Spark and broadcast to tasks.

All bits for a key are stored in one word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). The filter allocates at least one word per key, up to ``MOST_WORDS``. Additional keys only increase
the false positive rate.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_WORDS = 2**22

_BITS_PER_KEY = 6


def _word_indices(keys: np.ndarray, num_words: int) -> np.ndarray:
    return (keys >> 6 * _BITS_PER_KEY & num_words - 1).view(np.int64)


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (keys >> 6 * i & 63) for i in range(_BITS_PER_KEY)]
    )


def build_bloom_filter(
    df: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over a column of ``df``, which should already be materialised.

    The returned function can be called in tasks to get the indices of hashes that may be in the column.
    """
    num_words = min(2 ** df.count().bit_length(), MOST_WORDS)

    def encode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in (batch[0].to_numpy().view(np.uint64) for batch in batches):
            yield pa.record_batch(
                {
                    "word": _word_indices(keys, num_words),
                    "bits": _bit_masks(keys).view(np.int64),
                }
            )

    word_masks = (
        df.select(column)
        .mapInArrow(encode_keys, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits"))
    )
    indices, bits = (array.to_numpy() for array in word_masks.toArrow().columns)
    bitset = np.zeros(num_words, np.uint64)
    bitset[indices] = bits.view(np.uint64)
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def probe(keys: np.ndarray) -> np.ndarray:
        words = broadcast_bitset.value.take(_word_indices(keys, num_words))
        candidates = np.flatnonzero(words >> (keys & 63) & 1)
        return candidates[_bit_masks(keys[candidates]) & ~words[candidates] == 0]

    return probe
