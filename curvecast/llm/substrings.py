"""Remove repeated passages with prefix-partitioned suffix trees.

The full suffix tree of the corpus is never materialized. Suffixes are grouped by their first word, hot prefixes are
extended word by word, and each group's subtree is built in memory (Mansour et al., "ERA", 2011). The hottest prefixes
are extended before the shuffle. A group that is still oversized is rekeyed with longer prefixes and shuffled once
more instead of being held in memory.

To keep the shuffle small, the trees compare words by short hash codes, which allows false positives but no false
negatives. Each candidate window is therefore counted by a 128-bit digest of its text, and kept if it occurs only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.kernels.batches import to_list_array
from curvecast.llm.frames import (
    split_by_group_size,
    estimate_shuffle_partitions,
    iter_text_chunks,
    texts_by_id,
)
from curvecast.llm.suffix_trees import Subtree, Suffixes, anchored_suffixes
from curvecast.llm.words import (
    Words,
    combine_hashes,
    coverage_mask,
    from_blobs,
    concat_ranges,
    to_blobs,
    window_hashes,
)
from curvecast.operators.skew import broadcast_if_small
from curvecast.session import checkpoint_and_release

MOST_CROWDED_PREFIXES = 4_000_000
CODE_BITS = 16

_SAMPLES_PER_GROUP = 16
_ROW_BYTES = 80
_SUFFIX_SCHEMA = (
    "prefix bigint, doc_id bigint, start int, length int, lead int, symbols binary"
)
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Passages of ``min_words`` words count as repeats. The other settings change the work, never the result.

    A prefix is lengthened if about ``group_size`` suffixes share it, and ``anchor_words`` is the least depth of a
    node that is looked into.
    """

    min_words: int = 35
    anchor_words: int = 8
    group_size: int = 2048

    def __post_init__(self):
        if not 1 <= self.anchor_words < self.min_words:
            raise ValueError("anchor_words must be at least 1 and below min_words")

    @property
    def largest_group(self) -> int:
        """The maximum number of suffixes in a group for which a subtree is built."""
        return 2 * self.group_size

    @property
    def suffixes_per_sighting(self) -> int:
        return max(1, self.group_size // _SAMPLES_PER_GROUP)


class _SuffixChunk:
    """The anchored suffixes of a chunk of documents."""

    def __init__(self, docs: pa.RecordBatch, settings: RepeatSettings):
        self._settings = settings
        self._ids = docs["doc_id"].to_numpy()
        self._words = Words(docs["text"])
        self._hashes = self._words.hashes()
        self._windows = window_hashes(self._hashes, settings.min_words)
        starts = self._words.window_starts(settings.min_words)
        self._suffixes = anchored_suffixes(
            self._hashes, starts, settings.min_words, settings.anchor_words
        )

    def sighted_prefixes(self) -> np.ndarray:
        """Return the empty prefix and every possible grouping prefix for each suffix in a sparse uniform sample."""
        is_sampled = (
            self._scattered(self._suffixes.anchor)
            % self._settings.suffixes_per_sighting
            == 0
        )
        sample = self._suffixes.only(is_sampled)
        roots = np.zeros(is_sampled.sum(), np.uint64)
        return np.concatenate(
            [roots, *self._prefixes(sample), self._windows[self._windows_of(sample)]]
        )

    def grouped(self, hot_prefixes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield suffixes keyed by their shortest prefix not in ``hot_prefixes``, then repeats that need no subtree.

        If even the full anchor is a hot prefix, each of its windows becomes a suffix keyed by the window's own hash.
        A window that is also hot was sampled several times, so it is a known repeat. Suffixes duplicated within this
        chunk are known repeats too, and only the first copy is passed on to the subtree search.
        """
        suffixes = self._suffixes
        min_words = self._settings.min_words
        prefix = np.zeros(len(suffixes.anchor), np.uint64)
        is_hot = np.ones(len(suffixes.anchor), bool)
        for extended_prefix in self._prefixes(suffixes):
            prefix[is_hot] = extended_prefix[is_hot]
            is_hot[is_hot] = _isin_sorted(prefix[is_hot], hot_prefixes)

        windows = self._windows_of(suffixes.only(is_hot))
        is_repeat = _isin_sorted(self._windows[windows], hot_prefixes)
        repeats = windows[is_repeat]
        windows = windows[~is_repeat]
        prefix = np.concatenate([prefix[~is_hot], self._windows[windows]])
        suffixes = Suffixes(
            *np.hstack(
                [suffixes.only(~is_hot), [windows, windows, windows + min_words]]
            )
        )

        edge_hashes = combine_hashes(
            self._windows[suffixes.start], self._windows[suffixes.end - min_words]
        )
        fingerprints = pd.Index(
            combine_hashes(edge_hashes, (suffixes.end - suffixes.start).view(np.uint64))
        )
        is_first = ~fingerprints.duplicated()
        yield self._rows(prefix[is_first], suffixes.only(is_first), with_symbols=True)

        repeats = np.union1d(
            repeats,
            self._windows_of(suffixes.only(fingerprints.duplicated(keep=False))),
        )
        start = repeats[np.diff(repeats, prepend=-2) != 1]
        end = repeats[np.diff(repeats, append=-2) != 1] + min_words
        yield self._rows(
            self._scattered(start), Suffixes(start, start, end), with_symbols=False
        )

    def _prefixes(self, suffixes: Suffixes) -> Iterator[np.ndarray]:
        prefix = np.zeros(len(suffixes.anchor), np.uint64)
        for depth in range(self._settings.anchor_words):
            yield (
                prefix := combine_hashes(prefix, self._hashes[suffixes.anchor + depth])
            )

    def _windows_of(self, suffixes: Suffixes) -> np.ndarray:
        return concat_ranges(
            suffixes.start, suffixes.end - suffixes.start - self._settings.min_words + 1
        )

    def _located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_idx = np.searchsorted(self._words.bounds, positions, side="right") - 1
        return self._ids[doc_idx], positions - self._words.bounds[doc_idx]

    def _scattered(self, positions: np.ndarray) -> np.ndarray:
        return combine_hashes(
            *(part.view(np.uint64) for part in self._located(positions))
        )

    def _rows(
        self, prefix: np.ndarray, suffixes: Suffixes, with_symbols: bool
    ) -> pa.RecordBatch:
        doc_ids, starts = self._located(suffixes.start)
        lengths = suffixes.end - suffixes.start
        symbol_counts = lengths * with_symbols
        codes = (
            self._hashes[concat_ranges(suffixes.start, symbol_counts)].astype(np.uint16)
            >> 16 - CODE_BITS
        )
        symbols = to_blobs(np.maximum(codes, 1), symbol_counts)
        return _build_suffix_batch(
            prefix, doc_ids, starts, lengths, suffixes.anchor - suffixes.start, symbols
        )


def _build_suffix_batch(
    prefix: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    lead: np.ndarray,
    symbols: pa.Array,
) -> pa.RecordBatch:
    """Build a batch of word spans, each anchored at offset ``lead``. Empty ``symbols`` mark a candidate repeat."""
    int_cols = {
        "start": start.astype(np.int32),
        "length": length.astype(np.int32),
        "lead": lead.astype(np.int32),
    }
    return pa.record_batch(
        {
            "prefix": prefix.view(np.int64),
            "doc_id": doc_id,
            **int_cols,
            "symbols": symbols,
        }
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, side="right") > np.searchsorted(
        sorted_values, values
    )


def find_hot_prefixes(
    texts_df: DataFrame, settings: RepeatSettings
) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of the hot prefixes and the estimated total number of suffixes.

    A prefix is hot if more than about ``group_size`` suffixes share it. Only the most frequent are returned, up to
    ``MOST_CROWDED_PREFIXES``.
    """

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "prefix": _SuffixChunk(docs, settings)
                    .sighted_prefixes()
                    .view(np.int64)
                }
            )

    counts_df = (
        texts_df.mapInArrow(sample_prefixes, "prefix bigint").groupBy("prefix").count()
    )
    hot_df = checkpoint_and_release(
        counts_df.where(F.col("count") >= _SAMPLES_PER_GROUP)
    )
    min_count = _SAMPLES_PER_GROUP
    num_hot, num_sampled = hot_df.agg(F.count("*"), F.max("count")).first()
    while num_hot > MOST_CROWDED_PREFIXES:
        min_count *= 2
        num_hot = hot_df.where(F.col("count") >= min_count).count()
    hot_prefixes = (
        hot_df.where(F.col("count") >= min_count)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )
    return (
        np.sort(hot_prefixes.view(np.uint64)),
        (num_sampled or 0) * settings.suffixes_per_sighting,
    )


def _to_repeat_rows(
    rows: pa.RecordBatch, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    zeros = np.zeros(len(rows), np.int64)
    repeats = _build_suffix_batch(
        zeros,
        rows["doc_id"].to_numpy(),
        start,
        length,
        zeros,
        pa.repeat(b"", len(rows)),
    )
    return repeats.filter(length > 0)


def _repeats_in(groups: pa.RecordBatch, settings: RepeatSettings) -> pa.RecordBatch:
    """Find candidate repeats in complete suffix groups, passing through those found earlier."""
    symbols, bounds = from_blobs(groups["symbols"], np.uint16)
    start, length, lead = (
        groups[name].to_numpy().copy() for name in ("start", "length", "lead")
    )
    if len(symbols):
        rows = np.flatnonzero(np.diff(bounds))
        tree = Subtree(
            symbols, Suffixes(bounds[rows] + lead[rows], bounds[rows], bounds[rows + 1])
        )
        left_len, right_len = tree.maximal_repeats(
            settings.min_words, settings.anchor_words
        )
        start[rows], length[rows] = (
            start[rows] + lead[rows] - left_len,
            left_len + right_len,
        )
    return _to_repeat_rows(groups, start, length)


def _rekey_by_anchor(rows: pa.RecordBatch, settings: RepeatSettings) -> pa.RecordBatch:
    """Extend each suffix's prefix key to include all the words of its anchor."""
    symbols, bounds = from_blobs(rows["symbols"], np.uint16)
    prefix = rows["prefix"].to_numpy().astype(np.uint64)
    suffix_idx = np.flatnonzero(np.diff(bounds))
    anchors = bounds[suffix_idx] + rows["lead"].to_numpy()[suffix_idx]
    for depth in range(settings.anchor_words):
        prefix[suffix_idx] = combine_hashes(
            prefix[suffix_idx], symbols[anchors + depth]
        )
    return rows.set_column(0, "prefix", pa.array(prefix.view(np.int64)))


def _rekey_by_window(rows: pa.RecordBatch, _: RepeatSettings) -> pa.RecordBatch:
    """Mark all rows as candidate repeats. The longest prefix is a full window, which needs only a count, not a tree."""
    return _to_repeat_rows(rows, rows["start"].to_numpy(), rows["length"].to_numpy())


def run_search_rounds(texts_df: DataFrame, settings: RepeatSettings) -> list[DataFrame]:
    """Return each shuffle round's output: candidate repeats, and suffixes (with ``symbols``) deferred to the next."""
    hot_prefixes, num_suffixes = find_hot_prefixes(texts_df, settings)
    hot_prefixes_bc = texts_df.sparkSession.sparkContext.broadcast(hot_prefixes)
    num_partitions = estimate_shuffle_partitions(
        texts_df.sparkSession, num_suffixes * (_ROW_BYTES + 3 * settings.min_words)
    )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in iter_text_chunks(batches):
            yield from _SuffixChunk(docs, settings).grouped(hot_prefixes_bc.value)

    def run_round(suffixes_df: DataFrame, rekey: Callable) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for groups, oversized in split_by_group_size(
                batches, "prefix", settings.largest_group
            ):
                yield from (_repeats_in(groups, settings), rekey(oversized, settings))

        return (
            suffixes_df.repartition(num_partitions, "prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(search, _SUFFIX_SCHEMA)
        )

    first_round_df = checkpoint_and_release(
        run_round(
            texts_df.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA), _rekey_by_anchor
        )
    )
    return [
        first_round_df,
        run_round(first_round_df.where(F.length("symbols") > 0), _rekey_by_window),
    ]


def _find_candidate_spans(texts_df: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return possibly overlapping ``start:end`` word spans per ``doc_id`` that cover every repeated window's start."""
    first_round_df, second_round_df = run_search_rounds(texts_df, settings)
    end = F.col("start") + F.col("length") - settings.min_words + 1
    return (
        first_round_df.union(second_round_df)
        .where(F.length("symbols") == 0)
        .select("doc_id", "start", end.alias("end"))
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per ``doc_id`` into ``starts`` and ``ends`` arrays.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """
    edges = [
        F.sort_array(F.collect_list(edge)).alias(f"all_{edge}s")
        for edge in ("start", "end")
    ]

    def follows_gap(idx: Column) -> Column:
        return F.coalesce(
            F.get("all_starts", idx) > F.get("all_ends", idx - 1), F.lit(True)
        )

    starts = F.filter("all_starts", lambda _, idx: follows_gap(idx)).alias("starts")
    ends = F.filter("all_ends", lambda _, idx: follows_gap(idx + 1)).alias("ends")
    return spans_df.groupBy("doc_id").agg(*edges).select("doc_id", starts, ends)


def _to_flat_positions(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-document word positions to flat positions in ``words``. Null lists are treated as empty."""
    return (
        words.bounds[:-1].repeat(positions.value_lengths().fill_null(0))
        + positions.flatten().to_numpy()
    )


def _find_unique_windows(candidates_df: DataFrame, min_words: int) -> DataFrame:
    """Return false positives per ``doc_id`` as ``spared``: windows between ``starts`` and ``ends`` with unique text.

    Every occurrence of a true repeat is a candidate, so only the candidate windows need to be counted.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in iter_text_chunks(batches):
            words = Words(docs["text"])
            starts, (data, bounds) = (
                _to_flat_positions(words, docs["starts"]),
                words.single_spaced(),
            )
            windows, text = (
                concat_ranges(starts, _to_flat_positions(words, docs["ends"]) - starts),
                data.tobytes(),
            )
            spans = zip(bounds[windows].tolist(), bounds[windows + min_words].tolist())
            digests = np.frombuffer(
                b"".join(
                    [xxhash.xxh3_128_digest(text[start:end]) for start, end in spans]
                ),
                np.int64,
            )
            doc_idx = words.owners()[windows]
            location_cols = {
                "doc_id": docs["doc_id"].take(doc_idx),
                "window": (windows - words.bounds[doc_idx]).astype(np.int32),
            }
            yield pa.record_batch(
                {
                    "high": digests[::2].copy(),
                    "low": digests[1::2].copy(),
                    **location_cols,
                }
            )

    by_digest = candidates_df.mapInArrow(
        hash_windows, "high bigint, low bigint, doc_id bigint, window int"
    ).groupBy("high", "low")
    counts_df = by_digest.agg(
        F.count("*").alias("count"),
        *(F.min(name).alias(name) for name in ("doc_id", "window")),
    )
    return (
        counts_df.where("count = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("spared"))
    )


def _remove_repeated_windows(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Remove the words of candidate windows not listed in ``spared``, along with each word's trailing whitespace."""
    words = Words(docs["text"])
    doc_offsets = words.bounds[:-1]
    doc_idx = words.owners()
    is_repeat_start = coverage_mask(
        _to_flat_positions(words, docs["starts"]),
        _to_flat_positions(words, docs["ends"]),
        len(words),
    )
    is_repeat_start[_to_flat_positions(words, docs["spared"])] = False
    windows = np.flatnonzero(is_repeat_start)
    is_removed = coverage_mask(windows, windows + min_words, len(words))
    run_labels = np.where(is_removed, doc_idx, -1)
    start = np.flatnonzero(is_removed & (np.diff(run_labels, prepend=-1) != 0))
    end = np.flatnonzero(is_removed & (np.diff(run_labels, append=-1) != 0)) + 1
    span_doc_idx = doc_idx[start]
    text_ends = words.text_bounds[1:] - 1

    byte_starts = words.starts[start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], text_ends[span_doc_idx]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[text_ends] = False
    lengths = (
        text_ends
        - words.text_bounds[:-1]
        - np.bincount(span_doc_idx, byte_ends - byte_starts, len(docs)).astype(np.int64)
    )

    spans = pa.StructArray.from_arrays(
        (np.stack([start, end]) - doc_offsets[span_doc_idx]).astype(np.int32),
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": to_blobs(words.data[keep_mask], lengths).view(pa.string()),
            "n_words": words.counts,
            "n_removed": words.totals(is_removed),
            "removed": to_list_array(
                spans, np.bincount(span_doc_idx, minlength=len(docs))
            ),
        }
    )


def remove_repeats(
    docs_df: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in ``docs_df``.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first and those within a single document. Returns, per ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed`` and the ``removed`` spans as zero-based, half-open word ranges.

    Nothing is removed from null, empty or short texts, long texts are searched in full, and empty input gives empty
    output. Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the maximum text, so they
    do not count as repeats of each other. Other columns are ignored, regardless of their names.
    """
    texts_df = texts_by_id(docs_df)
    candidates_df = checkpoint_and_release(
        _merge_spans(_find_candidate_spans(texts_df, settings))
    )
    false_positives_df = _find_unique_windows(
        texts_df.join(broadcast_if_small(candidates_df), "doc_id"), settings.min_words
    )
    spans_df = checkpoint_and_release(
        candidates_df.join(false_positives_df, "doc_id", "left")
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_repeated_windows(chunk, settings.min_words)
            for chunk in iter_text_chunks(batches)
        )

    return texts_df.join(broadcast_if_small(spans_df), "doc_id", "left").mapInArrow(
        remove_spans, f"doc_id bigint, {_RESULT_SCHEMA}"
    )
