"""Vectorized word splitting and hashing for Arrow text batches, using NumPy to avoid a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20

_INLINE_BYTES = 32
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _GAMMA + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position. Windows that overrun the end are invalid."""
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = combine_hashes(windows[:-step], windows[step:])
        current_width = current_width + step
    return windows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one half-open span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def slice_by_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into contiguous slices of about ``limit`` bytes to keep memory usage low."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive ``values`` into an Arrow binary array with one element per entry in ``lengths``."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_blobs(blobs: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary or string array into a flat array of values and the element offsets into it."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, blobs.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


class Words:
    """Word spans for a batch of texts, split on ASCII whitespace or on the ``separators`` byte lookup table.

    ``data`` holds the newline-terminated UTF-8 texts, with text ``i`` starting at ``text_bounds[i]``. Word ``j`` is
    ``data[starts[j]:ends[j]]``, and text ``i`` has ``counts[i]`` words starting at word index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray | None = None):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_bounds = from_blobs(terminated_texts, np.uint8)
        is_separator = (
            (self.data == 32) | (self.data - 9 < 5)
            if separators is None
            else separators.take(self.data)
        )
        word_boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def cut_at(self, offsets: np.ndarray) -> None:
        """Split words in place at the given ``offsets`` into ``data``. Each must fall strictly inside a word."""
        self.starts = np.sort(np.append(self.starts, offsets), kind="stable")
        self.ends = np.sort(np.append(self.ends, offsets), kind="stable")
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the words at ``indices`` as bytes."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte array of all words, each followed by one space, and the word offsets into it."""
        lengths = self.ends - self.starts + 1
        data = self.data.take(concat_ranges(self.starts, lengths))
        offsets = lengths_to_offsets(lengths)
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share a code exactly when they are equal."""
        words_and_separators = to_blobs(
            self.data,
            np.diff(np.column_stack([self.starts, self.ends]).ravel(), prepend=0),
        )
        return (
            words_and_separators.take(np.arange(1, 2 * len(self), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words up to ``_INLINE_BYTES`` are hashed in vectorized 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.view(np.uint64),
            uint64_view[self.starts] & _BYTE_MASKS.take(lengths, mode="clip"),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _INLINE_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(word) for word in self.spelled(pending)],
            np.uint64,
        )
        return hashes
