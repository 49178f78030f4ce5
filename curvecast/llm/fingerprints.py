"""Rabin-Karp fingerprints of word n-grams, and the record format used to shuffle their counts.

A *tally* is a partial count: the phrase of length ``words`` at ``position`` in document ``doc_id`` occurs ``count``
times in one batch of texts. Occurrences are compared word by word, so the count is valid even if ``fingerprint``
collides with another phrase's. ``home`` is the record's destination bucket in the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curvecast.llm.words import (
    Words,
    lengths_to_offsets,
    byte_lookup_table,
    slice_by_weight,
    concat_ranges,
    mix64,
    to_blobs,
)

COUNT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u4"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("words", "u1"),
        ("count", "<i4"),
        ("home", "<i4"),
    ]
)
# Separate hash bits select the bucket, and each bucket holds about a million phrases regardless of corpus size.
FINGERPRINT_BITS = 24

# Clause delimiters and other word separators.
_CLAUSE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"
_IS_CLAUSE_END = byte_lookup_table(_CLAUSE_ENDS)
_IS_GAP = byte_lookup_table(_CLAUSE_ENDS + _SPACES)
# Any odd base has an inverse modulo 2 ** 64.
_HASH_BASE = 0xD6E8FEB86659FD93
_COUNTS_PER_CHUNK = 2**18


def tokenize_clauses(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words on whitespace and clause-ending punctuation."""
    return Words(pc.ascii_lower(texts), _IS_GAP)


def _words_left_in_clause(words: Words) -> np.ndarray:
    ends = np.searchsorted(
        words.starts, np.flatnonzero(_IS_CLAUSE_END.take(words.data))
    )
    return ends.repeat(np.diff(ends, prepend=0)) - np.arange(len(words))


class RollingHash:
    """Polynomial rolling hash. Stores prefix sums of ``hashes[i] * base ** i`` to hash any n-gram in O(1)."""

    def __init__(self, hashes: np.ndarray):
        powers, self._inverse_powers = (
            np.full(len(hashes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.append(np.uint64(0), (hashes * powers).cumsum())

    def of_runs(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit keys. Sorting packed (key, index) pairs is several times faster."""
    return np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    ).astype(np.uint32)


def count_phrases(
    docs: pa.RecordBatch, most_words: int, num_buckets: int
) -> np.ndarray:
    """Count phrases of 0 to ``most_words`` words within clauses, per ``lang``, setting ``home`` to the hash bucket.

    The empty phrase is counted once per word.
    """
    words = tokenize_clauses(docs["text"])
    languages = docs["lang"].dictionary_encode()
    text_indices = words.owners()
    codes = words.codes()
    words_left = _words_left_in_clause(words)
    lang_ids = languages.indices.to_numpy()[text_indices]
    salts = np.array(
        [
            xxhash.xxh3_64_intdigest(name.encode())
            for name in languages.dictionary.to_pylist()
        ],
        np.uint64,
    )
    rolling_hash = RollingHash(words.hashes())
    tallies = []

    for length in range(most_words + 1):
        starts = np.flatnonzero(words_left >= length)
        hashes = mix64(
            rolling_hash.of_runs(starts, length)
            + salts[lang_ids[starts]]
            + np.uint64(length)
        )
        order = _stable_argsort(
            keys := hashes & np.uint64(2 ** (FINGERPRINT_BITS + 8) - 1)
        )
        # Only adjacent entries with equal keys can be merged. Compare their words to rule out hash collisions.
        candidates = np.flatnonzero(np.diff(keys[order]) == 0)
        left = starts[order[candidates]]
        right = starts[order[candidates + 1]]
        is_equal = lang_ids[left] == lang_ids[right]
        for offset in range(length):
            is_equal &= codes[left + offset] == codes[right + offset]
        group_starts = np.delete(np.arange(len(starts)), candidates[is_equal] + 1)
        counts = np.zeros(len(starts), np.int32)
        counts[order[group_starts]] = np.diff(group_starts, append=len(starts))

        first = np.flatnonzero(counts)
        doc_indices = text_indices[starts[first]]
        records = np.empty(len(first), COUNT_DTYPE)
        records["fingerprint"], records["words"], records["count"] = (
            keys[first] >> 8,
            length,
            counts[first],
        )
        records["doc_id"], records["position"] = (
            docs["doc_id"].to_numpy()[doc_indices],
            starts[first] - words.bounds[doc_indices],
        )
        records["home"] = (hashes[first] >> 32) * num_buckets >> 32
        tallies.append(records)
    return _concat_counts(tallies)


def pack_cells(tallies: np.ndarray, span: int = 1) -> pa.RecordBatch:
    """Pack ``tallies`` into one compressed blob (a *cell*) per range of ``span`` buckets.

    ``home`` is the range index and ``number`` the record count. Delta-encoding the document ids and byte-transposing
    the records reduces the compressed size to about five bytes per tally.
    """
    order = _stable_argsort(cell_ids := tallies["home"] // span)
    group_starts = np.flatnonzero(np.diff(cell_ids[order].astype(np.int64), prepend=-1))
    rows = _as_bytes(tallies).take(order, axis=0)
    row_counts = np.diff(group_starts, append=len(order))
    doc_ids = rows.ravel().view(COUNT_DTYPE)["doc_id"]
    previous_ids = np.roll(doc_ids, 1)
    previous_ids[group_starts] = 0
    doc_ids -= previous_ids
    buffers = (
        rows[start : start + count].T.ravel()
        for start, count in zip(group_starts.tolist(), row_counts.tolist())
    )
    cells = pa.array(
        [pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers], pa.binary()
    )
    return pa.record_batch(
        {"home": cell_ids[order[group_starts]], "number": row_counts, "tallies": cells}
    )


def from_cells(cells: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode the tallies serialized by ``pack_cells``."""
    row_counts = cells["number"].to_numpy()
    sizes = (row_counts * COUNT_DTYPE.itemsize).tolist()
    buffers = (
        pa.decompress(cell, size, "zstd")
        for cell, size in zip(cells["tallies"].to_pylist(), sizes)
    )
    byte_planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(COUNT_DTYPE.itemsize, -1)
            for buffer in buffers
        ]
    )
    tallies = byte_planes.T.ravel().view(COUNT_DTYPE)
    prefix_sums = lengths_to_offsets(tallies["doc_id"])
    tallies["doc_id"] = prefix_sums[1:] - prefix_sums[
        lengths_to_offsets(row_counts)[:-1]
    ].repeat(row_counts)
    return tallies


def unpack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode batches of cells, yielding their tallies in chunks."""
    for cells in batches:
        yield from (
            from_cells(cells[rows])
            for rows in slice_by_weight(cells["number"].to_numpy(), _COUNTS_PER_CHUNK)
        )


def _take_chunks(chunks: Iterator[np.ndarray], min_rows: int) -> list[np.ndarray]:
    """Read from ``chunks`` until at least ``min_rows`` tallies are collected or the iterator is exhausted."""
    parts, num_rows = [], 0
    while num_rows < min_rows and (chunk := next(chunks, None)) is not None:
        parts.append(chunk)
        num_rows += len(chunk)
    return parts


def regroup_cells(
    batches: Iterator[pa.RecordBatch], span: int, held: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Repack coarser cells into cells of ``span`` buckets, buffering about ``held`` tallies at a time."""
    chunks = unpack_cells(batches)
    while parts := _take_chunks(chunks, held):
        yield pack_cells(_concat_counts(parts), span)


def _as_bytes(tallies: np.ndarray) -> np.ndarray:
    """View tallies as rows of bytes, which NumPy copies several times faster than structured records."""
    return tallies.view(np.uint8).reshape(-1, COUNT_DTYPE.itemsize)


def _concat_counts(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(COUNT_DTYPE)


def filter_frequent_counts(
    chunks: Iterator[np.ndarray], least: int, held: int = 2**20
) -> Iterator[np.ndarray]:
    """Filter one bucket's tallies to fingerprints with a total count of ``least`` or more.

    Qualifying tallies are flushed about every ``held`` input records. After a flush, fewer than ``least`` tallies
    per fingerprint remain buffered, however frequent it is.
    """
    pending = np.zeros(0, COUNT_DTYPE)
    frequent_keys = np.zeros(0, np.uint32)
    while parts := _take_chunks(chunks, held):
        pending = _concat_counts([pending, *parts])
        order = _stable_argsort(pending["fingerprint"])
        sorted_keys = pending["fingerprint"][order]
        group_starts = np.flatnonzero(
            np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        )
        totals = np.add.reduceat(pending["count"][order], group_starts, dtype=np.int64)
        meets_threshold = (totals >= least) | pd.Index(sorted_keys[group_starts]).isin(
            frequent_keys
        )
        frequent_keys = np.union1d(
            frequent_keys, sorted_keys[group_starts[meets_threshold]]
        )
        is_frequent = np.zeros(len(pending), bool)
        is_frequent[
            order[meets_threshold.repeat(np.diff(group_starts, append=len(order)))]
        ] = True
        yield _as_bytes(pending).compress(is_frequent, axis=0).ravel().view(COUNT_DTYPE)
        pending = (
            _as_bytes(pending).compress(~is_frequent, axis=0).ravel().view(COUNT_DTYPE)
        )


def extract_phrases(
    texts: pa.Array,
    text_indices: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Extract phrases by text index, word position and word count, joining the words with single spaces."""
    words = tokenize_clauses(texts)
    (data, offsets), starts = (
        words.single_spaced(),
        words.bounds[text_indices] + positions,
    )
    sizes = np.maximum(offsets[starts + lengths] - offsets[starts] - 1, 0)
    return to_blobs(data.take(concat_ranges(offsets[starts], sizes)), sizes).view(
        pa.string()
    )
