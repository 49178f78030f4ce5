"""Sparse, truncated suffix trees over words, stored as arrays.

Only suffixes that start at an *anchor* are inserted. A window's anchor is the start of its minimizer: the n-gram of
``anchor_words`` words with the smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows
have the same anchor offset, so every repeated window appears as an internal node at least ``anchor_words`` deep. The
part before the anchor is found by extending that node's leaves to the left (Khan et al., "A practical algorithm for
finding maximal exact matches in large sequence datasets using sparse suffix arrays", 2009).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from curvecast.llm.words import window_hashes

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Suffixes(NamedTuple):
    """Suffixes as word positions. Each ``start:end`` span covers all the windows that share the ``anchor``."""

    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def only(self, mask: np.ndarray) -> "Suffixes":
        return Suffixes(*(field[mask] for field in self))


def anchored_suffixes(
    hashes: np.ndarray, window_starts: np.ndarray, min_words: int, anchor_words: int
) -> Suffixes:
    """Return the anchored suffixes for the windows of ``min_words`` words that begin at ``window_starts``."""
    minimizers = (window_hashes(hashes, anchor_words) & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    anchors = (minimizers[window_starts] & _LOW_32_BITS_MASK).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.flatnonzero(np.diff(anchors, append=-1))
    return Suffixes(
        anchors[first], window_starts[first], window_starts[last] + min_words
    )


def _build_symbol_paths(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Return one row of symbols per start position, read in ``direction`` and padded with at least one 0 terminator."""
    steps = np.arange(lengths.max(initial=0) + 1)
    return symbols.take(starts[:, None] + direction * steps, mode="clip") * (
        steps < lengths[:, None]
    )


def _lexicographic_argsort(paths: np.ndarray) -> np.ndarray:
    return np.argsort(paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel())


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first != second) | (first == 0)).argmax(axis=1)


class Subtree:
    """A suffix tree over a subset of the suffixes of ``symbols``, which must be non-zero.

    It is stored as a suffix array (``leaves``) and an LCP array (``forks``) holding each leaf's longest common prefix
    length with the previous leaf. An internal node is a maximal run of leaves whose minimum LCP is the node's depth.
    """

    def __init__(self, symbols: np.ndarray, suffixes: Suffixes):
        paths = _build_symbol_paths(
            symbols, suffixes.anchor, suffixes.end - suffixes.anchor, 1
        )
        self._symbols, self._suffixes = symbols, suffixes
        self.leaves = _lexicographic_argsort(paths)
        self.forks = np.zeros(len(paths), np.int64)
        self.forks[1:] = _common_prefix_length(
            paths[self.leaves[:-1]], paths[self.leaves[1:]]
        )

    def deep_nodes(
        self, min_depth: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each depth of at least ``min_depth``, the leaves under internal nodes of that depth, and their node ids."""
        for depth in np.unique(self.forks[self.forks >= min_depth]).tolist():
            node_ids = np.cumsum(self.forks < depth)
            is_descendant = np.isin(
                node_ids, node_ids[self.forks == depth], kind="table"
            )
            yield depth, self.leaves[is_descendant], node_ids[is_descendant]

    def maximal_repeats(
        self, min_words: int, anchor_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far repeats of at least ``min_words`` extend left and right from each anchor, or 0 and 0 if none.

        A node's leaves match to the right for the node's depth. When they are sorted by left context, each leaf is
        adjacent to its longest match to the left, so only adjacent pairs need to be compared.
        """
        anchor, start, _ = self._suffixes
        left_contexts = _build_symbol_paths(
            self._symbols, anchor - 1, anchor - start, -1
        )
        rank = np.argsort(_lexicographic_argsort(left_contexts))
        left_len, right_len = np.zeros((2, len(anchor)), np.int64)
        for depth, leaves, node_ids in self.deep_nodes(anchor_words):
            leaves = leaves[np.lexsort((rank[leaves], node_ids))]
            pairs = np.stack([leaves[:-1], leaves[1:]])[
                :, node_ids[:-1] == node_ids[1:]
            ]
            extension = _common_prefix_length(*left_contexts[pairs])
            meets_min_length = extension + depth >= min_words
            for leaf_idx in pairs[:, meets_min_length]:
                left_len[leaf_idx] = np.maximum(
                    left_len[leaf_idx], extension[meets_min_length]
                )
                right_len[leaf_idx] = depth
        return left_len, right_len
