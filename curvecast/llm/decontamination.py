"""Detect benchmark contamination in documents with word-level fuzzy matching.

The corpus is scanned twice regardless of benchmark size, and neither dataset is collected to a single node:

1. Split the items into segments (see :mod:`curvecast.llm.pigeonholes`) and add their keys to a bounded Bloom filter.
2. Scan for n-grams that pass the filter and join them to the segments. A phrase shared by many items produces far more
   hits than true matches, so the join also filters out hits whose surrounding words don't match the item.
3. Scan again to extract the spans around the remaining hits, and join them to their items to compute edit distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.llm import pigeonholes
from curvecast.llm.frames import make_text_udf, iter_text_chunks, text_or_empty
from curvecast.llm.key_filter import build_bloom_filter
from curvecast.llm.pigeonholes import SET_WORDS
from curvecast.llm.words import slice_by_weight, concat_ranges, to_blobs
from curvecast.operators.skew import SkewAwareLookup, broadcast_if_small
from curvecast.session import checkpoint

_WORDS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class MatchSettings:
    """Match settings: an ``n``-word item allows ``floor(edit_rate * n)`` word insertions, deletions or substitutions."""

    edit_rate: float = 0.15

    def __post_init__(self):
        if not 0 <= self.edit_rate < 1:
            raise ValueError("edit_rate must lie in [0, 1)")


def _schema_with_word_set(column_names: str, prefix: str) -> str:
    return ", ".join(
        f"{name} bigint"
        for name in [*column_names.split(), *(f"{prefix}{n}" for n in range(SET_WORDS))]
    )


def find_candidate_spans(
    texts: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return candidate spans (``doc_id``, ``item``, word offsets ``start:end``) covering every item occurrence."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from pigeonholes.split_into_segments(chunk, settings.edit_rate)

    schema = _schema_with_word_set("key key_words item before after slack", "needed")
    segments = checkpoint(items.select("item", "text").mapInArrow(split_items, schema))
    key_lengths = sorted(segments.agg(F.collect_set("key_words")).first()[0])
    bloom_filter = build_bloom_filter(segments, "key")

    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from pigeonholes.find_candidate_matches(
                chunk, key_lengths, bloom_filter
            )

    hits = texts.mapInArrow(
        find_hits, _schema_with_word_set("key doc_id position", "near")
    )
    missing_bits_expr = " + ".join(
        f"bit_count(needed{n} & ~near{n})" for n in range(SET_WORDS)
    )
    candidates = (
        SkewAwareLookup(segments, "key")
        .attach_to(hits, "doc_id", "inner")
        .filter(f"{missing_bits_expr} <= slack")
    )
    return candidates.selectExpr(
        "doc_id", "item", "position - before AS start", "position + after AS end"
    )


def _extract_span_hashes(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``item`` and word hashes (``stretch``) of each merged candidate span."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = pigeonholes.split_normalized_words(chunk["text"])
            hashes = words.hashes()
            spans = pigeonholes.merge_candidate_spans(words, chunk["suspects"])
            for span_slice in slice_by_weight(spans[3] - spans[2], _WORDS_PER_CHUNK):
                text_indices, item, start, end = spans[:, span_slice]
                span_hashes = to_blobs(
                    hashes.take(concat_ranges(start, end - start)), end - start
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(text_indices),
                        "item": item,
                        "stretch": span_hashes,
                    }
                )

    spans_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_set(F.struct("item", "start", "end")).alias("suspects")
    )
    candidate_docs = texts.join(broadcast_if_small(checkpoint(spans_by_doc)), "doc_id")
    return candidate_docs.mapInArrow(
        extract_spans, "doc_id bigint, item bigint, stretch binary"
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where the document contains the item, with the minimum ``edits``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case, punctuation and whitespace. There are no
    length limits; a very short item may match by chance, so its word count is returned as ``item_words``.

    Null or wordless texts and items produce no matches, nor does an empty table. Duplicate rows count once, and a
    null ``item_id`` is treated as a regular id. Documents with a null id are skipped, and rows with the same id share
    their matches. Extra columns in either table are ignored, regardless of name.
    """

    def encode_items(chunk: pa.Array) -> pa.Array:
        words = pigeonholes.split_normalized_words(chunk)
        max_edits = pigeonholes.max_edit_distances(words.counts, settings.edit_rate)
        patterns = words.hashes()
        fields = {
            "item_words": words.counts,
            "budget": max_edits,
            "pattern": to_blobs(patterns, words.counts),
        }
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf("int")
    def min_edit_distance(patterns: pa.Array, spans: pa.Array) -> pa.Array:
        hash_lists = (
            (np.frombuffer(blob, np.uint64).tolist() for blob in column.to_pylist())
            for column in (patterns, spans)
        )
        return pa.array(map(pigeonholes.least_edits, *hash_lists), pa.int32())

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).filter("doc_id IS NOT NULL")
    distinct_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    indexed_items = distinct_items.withColumn("item", F.monotonically_increasing_id())
    item_struct = make_text_udf(
        encode_items, "item_words bigint, budget bigint, pattern binary"
    )(F.col("text")).alias("more")
    items = checkpoint(
        indexed_items.select("*", item_struct).select(*indexed_items.columns, "more.*")
    )

    # Extracting and comparing spans in one stage would need two Python workers per core. Executors reuse workers,
    # and each one loads its own copy of whatever later jobs need, such as a tokenizer.
    spans = checkpoint(
        _extract_span_hashes(texts, find_candidate_spans(texts, items, settings))
    )
    pairs = SkewAwareLookup(items.drop("text"), "item").attach_to(
        spans, "doc_id", "inner"
    )
    grouped_pairs = pairs.groupBy("doc_id", "item_id", "item_words", "budget")
    matches = grouped_pairs.agg(
        F.min(min_edit_distance("pattern", "stretch")).alias("edits")
    ).filter("edits <= budget")
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"), F.max("item_words").alias("item_words")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Summarize ``find_benchmark_matches`` per ``doc_id`` with a ``contaminated`` flag and match count ``n_items``.

    ``closest_item`` is the item with the fewest ``edits``, with ties broken by lowest id. ``longest_item_words`` is
    the word count of the longest matched item. All three are null for a clean document.
    """
    aggregations = [
        F.count("*"),
        F.min(F.struct("edits", "item_id")),
        F.max("item_words"),
    ]
    match_stats = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    doc_ids = docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(
        match_stats.toDF("doc_id", "n_items", "closest", "longest_item_words"),
        "doc_id",
        "left",
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.edits",
        "longest_item_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has a benchmark match. All columns are preserved, regardless of name."""
    contaminated_ids = checkpoint(
        find_benchmark_matches(docs, benchmark, settings).select("doc_id").distinct()
    )
    return docs.filter(F.col("doc_id").isNotNull()).join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    )
