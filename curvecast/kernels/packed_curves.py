"""Lossless compression of return curves, to reduce shuffle size in large searches.

Closes are delta-encoded and bit-packed to the width of the largest delta. Closes that are exact decimals are stored
as scaled integers and all others as raw bit patterns, so unpacking always reproduces the original values exactly.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from curvecast.kernels.batches import to_matrix, without_float_warnings

# Size in bytes of the big-endian window length that prefixes each packed curve.
WINDOW_BYTES = 4

_HEADER = np.dtype(
    [("window", f">u{WINDOW_BYTES}"), ("decimals", "i1"), ("first", "<i8")]
)
_RAW_BITS_MARKER = -1
_SCALES = (10 ** np.arange(9)).astype(float)
_BIT_VALUES = 1 << np.arange(64, dtype=np.uint64)


@without_float_warnings
def pack_curves(closes: np.ndarray) -> pa.Array:
    """Encode each row of closes as a binary value. Closes are newest first, and the last is the curve's base price."""
    window = closes.shape[1] - 1
    ticks = closes.view(np.int64).copy()
    pending = np.arange(len(closes))
    header = np.zeros(len(closes), _HEADER)
    header["window"], header["decimals"] = window, _RAW_BITS_MARKER
    for decimals, scale in enumerate(_SCALES):
        scaled = np.rint(closes[pending] * scale).astype(np.int64)
        is_exact = ((scaled / scale).view(np.int64) == ticks[pending]).all(axis=1)
        exact_idx = pending[is_exact]
        pending = pending[~is_exact]
        ticks[exact_idx], header["decimals"][exact_idx] = scaled[is_exact], decimals
    header["first"], deltas = ticks[:, 0], np.diff(ticks)
    # Zigzag encoding moves the sign to the lowest bit, so small negative deltas also need few bits.
    zigzag = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    bit_widths = np.searchsorted(_BIT_VALUES, zigzag.max(axis=1), side="right")
    bit_planes = [
        np.packbits(zigzag & bit != 0, axis=1)
        for bit in _BIT_VALUES[: bit_widths.max(initial=0)]
    ]
    rows = np.hstack([header.view(np.uint8).reshape(-1, _HEADER.itemsize), *bit_planes])
    sizes = _HEADER.itemsize + bit_widths * -(-window // 8)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    data = rows[np.arange(rows.shape[1]) < sizes[:, None]]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


@without_float_warnings
def _unpack_curves(rows: np.ndarray, window: int) -> np.ndarray:
    header = rows[:, : _HEADER.itemsize].copy().view(_HEADER)
    bit_planes = np.unpackbits(rows[:, _HEADER.itemsize :], axis=1).reshape(
        len(rows), -1, window + -window % 8
    )
    zigzag = np.einsum("rbs,b->rs", bit_planes, _BIT_VALUES[: bit_planes.shape[1]])[
        :, :window
    ]
    deltas = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    ticks = np.cumsum(np.hstack([header["first"], deltas]), axis=1)
    closes = np.where(
        header["decimals"] == _RAW_BITS_MARKER,
        ticks.view(float),
        ticks / _SCALES[header["decimals"]],
    )
    return closes[:, :-1] / closes[:, -1:] - 1


def to_curve_matrix(ratios: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length curves, plain or packed, to a matrix of returns."""
    if ratios.type not in (pa.binary(), pa.large_binary()):
        return to_matrix(ratios)
    packed = ratios.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(packed) + 1, packed.offset * 8)
    data = np.frombuffer(data, np.uint8)
    sizes = np.diff(bounds)
    window = int.from_bytes(packed[0].as_py()[:WINDOW_BYTES])
    curves = np.empty((len(packed), window))
    for size in np.unique(sizes):
        row_idx = np.flatnonzero(sizes == size)
        curves[row_idx] = _unpack_curves(
            sliding_window_view(data, size)[bounds[row_idx]], window
        )
    return curves
