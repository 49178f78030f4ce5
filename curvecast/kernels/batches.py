"""Helpers for working on Arrow batches with NumPy."""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def without_float_warnings(routine: Callable) -> Callable:
    """Suppress floating-point warnings where NaN and infinities are expected. Picklable, unlike NumPy's decorator."""

    @functools.wraps(routine)
    def wrapper(*args, **kwargs):
        with np.errstate(all="ignore"):
            return routine(*args, **kwargs)

    return wrapper


def apply_to_non_null(routine: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``routine`` to the rows whose first column is not null, and return null for the others."""
    is_valid = pc.is_valid(columns[0]).to_numpy(zero_copy_only=False)
    if not is_valid.any():
        return pa.nulls(len(is_valid))
    results = routine(*(column.filter(is_valid) for column in columns))
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array with one list per row."""
    return (
        pa.array(values)
        if values.ndim == 1
        else to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    )


def group_indices_by_value(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct value of a column with the indices at which it occurs."""
    for value in pc.unique(column):
        yield value.as_py(), pc.indices_nonzero(pc.equal(column, value)).to_numpy()


def runs(column: pa.Array) -> Iterator[tuple[object, slice]]:
    """Return a ``(value, slice)`` pair for each run of consecutive equal values in a column."""
    encoded = pc.run_end_encode(column)
    ends = encoded.run_ends.to_pylist()
    return zip(encoded.values.to_pylist(), map(slice, [0, *ends], ends))
