"""Properties of the routines that run inside tasks, on generated input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from curvecast.kernels.cells import (
    find_cells_in_range,
    assign_cells,
    build_layout,
    compute_sketches,
)
from curvecast.kernels.distances import (
    RESOLUTION,
    select_top_k_pairs,
    close_pairs,
    kth_distance_bound,
)
from curvecast.kernels.fits import fit_isotonic
from curvecast.kernels.packed_curves import to_curve_matrix, pack_curves
from curvecast.kernels.trees import Histogram, Sample, grow_tree
from tests import naive

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

returns = st.sampled_from([0.0, 0.001, 0.002, 1e6]) | st.floats(-1, 3)
curve_sets = arrays(
    float, st.tuples(st.integers(4, 40), st.integers(2, 20)), elements=returns
)


@deterministic_settings
@given(curve_sets, st.integers(1, 8))
def test_close_pairs_hold_every_targets_best(curves, k):
    wanted = np.full(len(curves), k)
    radius = kth_distance_bound(curves, curves[::2], wanted) + RESOLUTION
    targets, candidates, distances = close_pairs(curves, curves, wanted, radius)
    assert distances == pytest.approx(
        ((curves[targets] - curves[candidates]) ** 2).sum(axis=1)
    )
    for target, curve in enumerate(curves):
        best = sorted(
            range(len(curves)), key=lambda other: naive.ssd(curve, curves[other])
        )[:k]
        assert set(best) <= set(candidates[targets == target])


def test_ties_do_not_multiply_the_pairs():
    curves = np.random.default_rng(0).normal(0.1, 1e-9, (500, 30))
    targets, candidates, _ = close_pairs(
        curves, curves, np.full(500, 7), np.full(500, RESOLUTION)
    )
    assert len(targets) == 500 * 7 and set(candidates) == set(range(7))


@deterministic_settings
@given(curve_sets, st.integers(1, 4), st.floats(0, 5))
def test_a_curve_reaches_the_cell_of_every_curve_within_its_radius(
    curves, cells, radius
):
    sketches = compute_sketches(curves)
    salts = np.arange(len(curves))
    layout = build_layout(sketches, salts, range(cells))
    home = assign_cells(layout, sketches, salts)
    assert np.ptp(np.bincount(home, minlength=cells)) <= 1
    reached = set(
        zip(*find_cells_in_range(layout, sketches, np.full(len(curves), radius)))
    )
    within = np.argwhere(((curves[:, None] - curves) ** 2).sum(axis=2) <= radius)
    assert {(target, home[other]) for target, other in within} <= reached


@deterministic_settings
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(2, 12), st.integers(0, 5))
def test_a_batch_of_trees_equals_trees_grown_one_by_one(seed, size, bins, depth):
    draw = np.random.default_rng(seed)
    x = np.sort(draw.integers(0, [[3], [20], [1000]], (3, size)).astype(float))
    y = draw.normal(size=(3, size))
    grown = grow_tree(Histogram(Sample.of_examples(x, y), bins), depth)
    for cuts, starts, values, own_x, own_y in zip(*grown, x, y):
        at = np.concatenate([own_x, own_x + 0.5])
        expected = naive.fit_tree(
            own_x, own_y, naive.candidate_splits(own_x, bins), depth
        )(at)
        assert values[starts][np.searchsorted(cuts[starts][1:], at)] == pytest.approx(
            expected
        )


def test_a_cut_separates_neighbouring_doubles():
    x = np.array([[np.nextafter(1.0, 0), 1.0]])
    y = np.array([[1.0, 2.0]])
    tree = grow_tree(Histogram(Sample.of_examples(x, y), 2), 1)
    assert x[0, 0] <= tree.cuts[0, 1] < x[0, 1]


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 8), st.floats(-9, 9)), min_size=1, max_size=25)
)
def test_isotonic_fit_equals_its_closed_form(points):
    x, y = np.array(points).T
    knots, values = fit_isotonic(x, y)
    expected = [
        max(
            min(y[(low <= x) & (x <= high)].mean() for high in knots[i:])
            for low in knots[: i + 1]
        )
        for i in range(len(knots))
    ]
    assert values == pytest.approx(expected, abs=1e-9)


quoted_prices = st.integers(-(10**7), 10**7).map(lambda cents: cents / 100)
close_shapes = st.tuples(st.integers(2, 6), st.integers(2, 20))


@deterministic_settings
@given(
    arrays(float, close_shapes, elements=quoted_prices)
    | arrays(float, close_shapes, elements=st.floats())
)
def test_packing_changes_no_curve(closes):
    with np.errstate(all="ignore"):
        expected = closes[:, :-1] / closes[:, -1:] - 1
    assert np.array_equal(
        to_curve_matrix(pack_curves(closes)), expected, equal_nan=True
    )
    assert np.array_equal(
        to_curve_matrix(pack_curves(closes)[1:]), expected[1:], equal_nan=True
    )
    assert len(pack_curves(closes[:0])) == 0


def test_trimming_pairs_keeps_all_that_tie_when_rounded():
    distances = [0.5, 0.100004, 0.3, 0.0, 0.099996, 0.2, 0.4]
    blocks = [
        (np.array([0]), np.array([number]), np.array([distance]))
        for number, distance in enumerate(distances)
    ]
    assert select_top_k_pairs(blocks, np.array([2]))[1].tolist() == [1, 3, 4]
