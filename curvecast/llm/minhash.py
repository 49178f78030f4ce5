"""Vectorised shingling, MinHash signatures, Bayesian pruning and exact set intersections.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012) on hashes truncated to one byte (Li and König, "b-Bit Minwise Hashing", 2010).
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from curvecast.llm.words import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)

HASHES_PER_ROUND = 32

_COLLISION_PROBABILITY = 1 / 256
_GRID_POINTS = 4000
_MATRIX_CELLS = 2**22
_PRODUCTS_PER_PAIR = 32


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the count per text. A shorter text forms one shingle."""
    words = Words(texts)
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)], counts


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Compute one MinHash signature per text, with one byte for each of ``length`` permutations."""
    mix_factor, *multipliers = mix64(np.arange(1, length + 2, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.zeros((len(counts), length), np.uint32)
    if len(hashes):
        values = hashes.astype(np.uint32)
        starts = lengths_to_offsets(counts[counts > 0])[:-1]
        min_hashes[counts > 0] = np.transpose(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
    return (min_hashes * mix_factor >> 24).astype(np.uint8)


def posterior_above_threshold(threshold: float, num_hashes: int) -> np.ndarray:
    """Return P(similarity >= threshold) under a uniform prior for each match count from 0 to ``num_hashes``."""
    edges = np.linspace(0, 1, _GRID_POINTS + 1)
    similarity = (edges[:-1] + edges[1:]) / 2
    match_probability = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    matches = np.arange(num_hashes + 1)[:, None]
    log_likelihood = matches * np.log(match_probability) + (
        num_hashes - matches
    ) * np.log1p(-match_probability)
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return posterior[:, edges[1:] >= threshold].sum(axis=1) / posterior.sum(axis=1)


def min_matches_per_round(threshold: float, tolerance: float, length: int) -> list[int]:
    """Return the minimum cumulative match count after each round for a posterior of at least ``tolerance``."""
    round_ends = range(HASHES_PER_ROUND, length + 1, HASHES_PER_ROUND)
    return [
        int(np.argmax(posterior_above_threshold(threshold, num_hashes) >= tolerance))
        for num_hashes in round_ends
    ]


def prune_pairs(
    pairs: np.ndarray, signatures: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Keep the ``pairs`` (a 2 x n array of indices into ``signatures``) that pass every pruning round."""
    match_counts = np.zeros(pairs.shape[1], np.int32)
    for i, required in enumerate(min_matches):
        values = np.ascontiguousarray(
            signatures[:, i * HASHES_PER_ROUND : (i + 1) * HASHES_PER_ROUND]
        )
        is_match = values.take(pairs[0], axis=0) == values.take(pairs[1], axis=0)
        match_counts += sum(np.bitwise_count(is_match.view(np.uint64)).T)
        if match_counts.min(initial=required) < required:
            pairs = pairs.compress(match_counts >= required, axis=1)
            match_counts = match_counts[match_counts >= required]
    return pairs


def _overlap_matrix(
    left_ids: np.ndarray, right_ids: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between left and right sets by multiplying incidence matrices in bounded blocks.

    Entries that pair a set with itself are not valid.
    """
    set_ids = np.union1d(left_ids, right_ids)
    sizes = offsets[set_ids + 1] - offsets[set_ids]
    codes = pd.factorize(values[concat_ranges(offsets[set_ids], sizes)])[0]
    left_rows, right_rows = (
        pd.Index(side).get_indexer(set_ids).repeat(sizes)
        for side in (left_ids, right_ids)
    )
    is_shared = (np.bincount(codes) > 1) & (np.bincount(codes, left_rows >= 0) > 0)
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
    num_columns = int(is_shared.sum())

    def build_incidence(rows: np.ndarray, num_rows: int, block: range) -> np.ndarray:
        in_block = (rows >= 0) & (columns >= block.start) & (columns < block.stop)
        matrix = np.zeros((num_rows, len(block)), np.float32)
        matrix[rows[in_block], columns[in_block] - block.start] = 1
        return matrix

    overlaps = np.zeros((len(left_ids), len(right_ids)))
    block_width = max(1, _MATRIX_CELLS // len(set_ids))
    for block in (
        range(num_columns)[start : start + block_width]
        for start in range(0, num_columns, block_width)
    ):
        overlaps += (
            build_incidence(left_rows, len(left_ids), block)
            @ build_incidence(right_rows, len(right_ids), block).T
        )
    return overlaps


def intersection_sizes(
    pairs: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Sparse pairs are intersected individually, and dense pairs use a matrix product.
    """
    (left_codes, left_ids), (right_codes, right_ids) = map(pd.factorize, pairs)
    if pairs.shape[1] > max(
        len(left_ids) + len(right_ids),
        len(left_ids) * len(right_ids) / _PRODUCTS_PER_PAIR,
    ):
        return _overlap_matrix(left_ids, right_ids, values, offsets)[
            left_codes, right_codes
        ].astype(np.int64)
    sets = {
        set_id: values[offsets[set_id] : offsets[set_id + 1]]
        for set_id in {*left_ids.tolist(), *right_ids.tolist()}
    }
    return np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pairs.T.tolist()
        ]
    )
