"""Array kernels for approximate matching of word sequences: segmentation, candidate generation and edit distance.

By the pigeonhole principle, if an item occurs with at most ``k`` edits, one of any ``k + 1`` segments matches exactly.
Likewise, if the segments are grouped into sections, some section of ``j`` segments has fewer than ``j`` edits and
contains an exact segment match (Navarro and Baeza-Yates, "Very fast and simple approximate string matching", 1999).
A candidate therefore qualifies only if its context is missing fewer than ``j`` of its section's words, which can be
checked with two small bitsets instead of the texts.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvecast.llm.words import (
    Words,
    byte_lookup_table,
    combine_hashes,
    from_blobs,
    concat_ranges,
)

KEY_WORDS = 8
SET_WORDS = 8

_PIECES_PER_SECTION = 8
_CONTEXT_WORDS = 48
_WORD_SET_BATCH_SIZE = 2**13
_SEPARATORS = byte_lookup_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words of letters, marks and digits. Each Chinese or Japanese character is a word."""
    data = from_blobs(texts, np.uint8)[0]
    # Skip the regexes for plain Latin text, where every non-ASCII character is a letter.
    is_multiply_or_divide_sign = data[np.flatnonzero(data == 0xC3) + 1] | 0x20 == 0xB7
    if ((data > 0xC9) | (data == 0xC2)).any() or is_multiply_or_divide_sign.any():
        texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    return Words(pc.utf8_lower(texts), _SEPARATORS)


def max_edit_distances(word_counts: np.ndarray, edit_rate: float) -> np.ndarray:
    return np.minimum(
        np.floor(word_counts * edit_rate + 1e-9).astype(np.int64), word_counts - 1
    )


def least_edits(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is stored as two bit vectors, for its positive and negative vertical deltas
    (Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999).
    """
    symbol_masks = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & all_rows_mask
    return min_distance


def _iter_ngram_hashes(
    hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``lengths``, which must be ascending, with the hashes of all word n-grams of that length."""
    ngram_hashes, n = hashes, 1
    for length in lengths:
        for n in range(n + 1, length + 1):
            ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[n - 1 :])
        yield length, ngram_hashes


def _with_word_sets(
    rows: dict, prefix: str, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield ``rows`` in batches, adding a bitset of each row's word hashes ``start:end`` as columns ``<prefix><n>``."""
    rows, lengths = pa.record_batch(rows), ends - starts
    for row_slice in (
        slice(offset, offset + _WORD_SET_BATCH_SIZE)
        for offset in range(0, len(rows), _WORD_SET_BATCH_SIZE)
    ):
        batch = rows[row_slice]
        bit_indices = hashes.take(
            concat_ranges(starts[row_slice], lengths[row_slice])
        ) % (64 * SET_WORDS)
        bitsets = np.zeros((len(batch), 64 * SET_WORDS), bool)
        bitsets[
            np.arange(len(batch)).repeat(lengths[row_slice]), bit_indices.view(np.int64)
        ] = True
        for i, bits in enumerate(np.packbits(bitsets, axis=1).view(np.int64).T.copy()):
            batch = batch.append_column(f"{prefix}{i}", pa.array(bits))
        yield batch


def split_into_segments(
    items: pa.RecordBatch, edit_rate: float
) -> Iterator[pa.RecordBatch]:
    """Split each ``item`` into ``k + 1`` segments, where ``k`` is its maximum edit distance.

    A segment's ``key`` is the hash of its first ``key_words`` words. In a true match, the item lies within ``before``
    and ``after`` words of the key's position, and at most ``slack`` of the ``needed`` words are missing.
    """
    words = split_normalized_words(items["text"])
    hashes = words.hashes()
    segment_counts = max_edit_distances(words.counts, edit_rate) + 1
    item_idx = np.arange(len(items)).repeat(segment_counts)
    segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
    item_start = words.bounds[item_idx]
    num_words = words.counts[item_idx]
    num_segments = segment_counts[item_idx]
    num_sections = -(-num_segments // _PIECES_PER_SECTION)
    start_segment, end_segment = (
        -(
            -(segment_idx * num_sections // num_segments + step)
            * num_segments
            // num_sections
        )
        for step in (0, 1)
    )
    offset, end, section_start, section_end = (
        num_words * bound // num_segments
        for bound in (segment_idx, segment_idx + 1, start_segment, end_segment)
    )

    key = np.zeros(len(item_idx), np.uint64)
    key_lengths = np.minimum(end - offset, KEY_WORDS)
    for length, ngram_hashes in _iter_ngram_hashes(
        hashes, np.unique(key_lengths).tolist()
    ):
        key[key_lengths == length] = ngram_hashes[
            (item_start + offset)[key_lengths == length]
        ]
    rows = {
        "key": key.view(np.int64),
        "key_words": key_lengths,
        "item": items["item"].take(item_idx),
    }
    rows |= {
        "before": offset + num_segments - 1,
        "after": num_words - offset + num_segments - 1,
        "slack": end_segment - start_segment - 1,
    }
    context_bounds = np.maximum(section_start, offset - _CONTEXT_WORDS), np.minimum(
        section_end, offset + _CONTEXT_WORDS
    )
    return _with_word_sets(
        rows, "needed", hashes, *(item_start + bound for bound in context_bounds)
    )


def find_candidate_matches(
    docs: pa.RecordBatch,
    key_lengths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield ``key``, ``doc_id``, ``position`` and a context bitset (``near``) per n-gram that may start a segment."""
    words = split_normalized_words(docs["text"])
    hashes = words.hashes()
    context_radius = _CONTEXT_WORDS + _PIECES_PER_SECTION
    for _, ngram_hashes in _iter_ngram_hashes(hashes, key_lengths):
        positions = key_filter(ngram_hashes)
        doc_idx = np.searchsorted(words.bounds, positions, side="right") - 1
        start = words.bounds[doc_idx]
        end = words.bounds[doc_idx + 1]
        rows = {
            "key": ngram_hashes[positions].view(np.int64),
            "doc_id": docs["doc_id"].take(doc_idx),
            "position": positions - start,
        }
        yield from _with_word_sets(
            rows,
            "near",
            hashes,
            np.maximum(start, positions - context_radius),
            np.minimum(end, positions + context_radius),
        )


def merge_candidate_spans(words: Words, candidates: pa.ListArray) -> np.ndarray:
    """Clip candidate spans to their document and merge overlapping spans of the same document and item.

    ``candidates`` holds a list of ``(item, start, end)`` per document. Returns an array of four rows: document index,
    item, and the start and end offsets into ``words``.
    """
    doc_idx = np.arange(len(candidates)).repeat(candidates.value_lengths())
    item, *bounds = (field.to_numpy() for field in candidates.flatten().flatten())
    start, end = words.bounds[doc_idx] + np.clip(bounds, 0, words.counts[doc_idx])
    spans = np.stack([doc_idx, item, start, end])
    doc_idx, item, start, end = spans[:, np.lexsort(spans[::-1])]
    is_boundary = np.ones(len(item) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(doc_idx) != 0) | (np.diff(item) != 0) | (start[1:] > end[:-1])
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return np.stack([doc_idx[is_first], item[is_first], start[is_first], end[is_last]])
