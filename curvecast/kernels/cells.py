"""Partition similar curves into k-d tree cells, which serve as shuffle keys for the peer search.

A curve's sketch is its first few discrete cosine transform (DCT) coefficients. The transform is orthonormal, so
sketch distance is a lower bound on curve distance (Agrawal, Faloutsos and Swami, "Efficient Similarity
Search in Sequence Databases", 1993). Cells are boxes in sketch space, split at the medians of a sample.

A layout is either a cell ID or a tuple ``(axis, value, salt, lower layout, upper layout)``. Sketches that lie
exactly on a split boundary are assigned by their salt, so even identical curves are distributed evenly.
"""

import numpy as np

SKETCH_LENGTH = 16

Layout = int | tuple


def compute_sketches(curves: np.ndarray) -> np.ndarray:
    """Return the leading DCT coefficients of each curve."""
    length = curves.shape[1]
    basis = np.cos(
        np.outer(np.arange(length) + 0.5, np.arange(min(length, SKETCH_LENGTH)))
        * np.pi
        / length
    )
    # Clipping never increases a distance. Rounding makes sketches reproducible across machines.
    return np.round(
        np.clip(np.nan_to_num(curves), -1e100, 1e100)
        @ (basis / np.linalg.norm(basis, axis=0)),
        9,
    )


def build_layout(sketches: np.ndarray, salts: np.ndarray, cell_ids: range) -> Layout:
    """Partition a sample evenly across ``cell_ids``, always splitting on the axis with the largest interquartile range."""
    if len(cell_ids) <= 1:
        return cell_ids.start
    lower_quartile, upper_quartile = np.sort(sketches, axis=0)[
        [len(salts) // 4, 3 * len(salts) // 4]
    ]
    axis = int(np.argmax(upper_quartile - lower_quartile))
    mid = len(cell_ids) // 2
    lower, upper = np.split(
        np.lexsort((salts, sketches[:, axis])), [len(salts) * mid // len(cell_ids)]
    )
    return (
        axis,
        float(sketches[upper[0], axis]),
        int(salts[upper[0]]),
        build_layout(sketches[lower], salts[lower], cell_ids[:mid]),
        build_layout(sketches[upper], salts[upper], cell_ids[mid:]),
    )


def assign_cells(layout: Layout, sketches: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return the cell ID of each sketch."""
    cell_ids = np.zeros(len(salts), dtype=np.int32)
    stack = [(layout, np.arange(len(salts)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, int):
            cell_ids[rows] = node
        elif len(rows):
            axis, split_value, salt, lower, upper = node
            is_below = np.where(
                sketches[rows, axis] == split_value,
                salts[rows] < salt,
                sketches[rows, axis] < split_value,
            )
            stack += [(lower, rows[is_below]), (upper, rows[~is_below])]
    return cell_ids


def find_cells_in_range(
    layout: Layout, sketches: np.ndarray, squared_radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending row indices, paired with the cells whose box may lie within that row's ``squared_radius``."""
    squared_radius = (
        np.sqrt(squared_radius) * (1 + 1e-9)
        + 1e-8
        + 1e-12 * np.linalg.norm(sketches, axis=1)
    ) ** 2
    stack = [
        (layout, np.arange(len(squared_radius)), np.zeros(len(squared_radius)), {})
    ]
    row_indices = [np.empty(0, dtype=int)]
    cell_ids = [np.empty(0, dtype=np.int32)]
    while stack:
        node, rows, distance, box = stack.pop()
        if isinstance(node, int):
            row_indices.append(rows)
            cell_ids.append(np.full(len(rows), node, dtype=np.int32))
            continue
        axis, split_value, _, lower, upper = node
        low, high = box.get(axis, (-np.inf, np.inf))
        coords = sketches[rows, axis]
        parent_axis_distance = (coords - np.clip(coords, low, high)) ** 2
        for child, extent in (
            (lower, (low, split_value)),
            (upper, (split_value, high)),
        ):
            child_distance = distance + (
                (coords - np.clip(coords, *extent)) ** 2 - parent_axis_distance
            )
            in_range = child_distance <= squared_radius[rows]
            if in_range.any():
                stack.append(
                    (
                        child,
                        rows[in_range],
                        child_distance[in_range],
                        box | {axis: extent},
                    )
                )
    row_indices = np.concatenate(row_indices)
    cell_ids = np.concatenate(cell_ids)
    order = np.argsort(row_indices, kind="stable")
    return row_indices[order], cell_ids[order]
