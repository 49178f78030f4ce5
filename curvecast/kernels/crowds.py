"""Crowds: very many curves so alike that their distances all round to 0, as those of proportional prices do.

Distance cannot prune a search within a crowd, but the tie-break by ticker can. A crowd's *leaders* are its least
tickers. A member that is at distance 0 from enough leaders can only be given tickers up to the last leader's, and
only from close by. Those few *rivals* form a cell of their own, which is all that such a member has to visit.
"""

from typing import NamedTuple

import numpy as np

from curvecast.kernels.distances import RESOLUTION, kth_distance_bound

# Maximum distance from a member's sketch to its cluster centre. Curves at distance 0 are closer together than this.
_CLUSTER_RADIUS = RESOLUTION**0.5


class DenseCluster(NamedTuple):
    centre: np.ndarray
    leaders: np.ndarray
    last_leader: str


def crowd_centres(
    sketches: np.ndarray, min_members: int
) -> list[tuple[int, np.ndarray]]:
    """Return ``(size, centre)`` for each cluster of at least ``min_members`` sampled sketches, densest first."""
    _, bin_indices, counts = np.unique(
        np.rint(sketches / _CLUSTER_RADIUS) + 0.0,
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    sums = np.zeros((len(counts), sketches.shape[1]))
    np.add.at(sums, bin_indices, sketches)
    # A cluster that straddles grid boundaries is split across several bins, so merge nearby bins.
    dense_bins = np.argsort(-counts, kind="stable")[
        : np.count_nonzero(4 * counts >= min_members)
    ]
    centres = sums[dense_bins] / counts[dense_bins, None]
    counts = counts[dense_bins]
    clusters = []
    while len(counts):
        is_near = np.linalg.norm(centres - centres[0], axis=1) <= _CLUSTER_RADIUS
        clusters.append((int(counts[is_near].sum()), centres[0]))
        centres = centres[~is_near]
        counts = counts[~is_near]
    return [(count, centre) for count, centre in clusters if count >= min_members]


def find_cluster_members(
    centre: np.ndarray, sketches: np.ndarray, radii: int = 1
) -> np.ndarray:
    """Return the indices of the sketches within ``radii`` times the cluster radius of ``centre``."""
    nearby_indices = np.flatnonzero(
        abs(sketches[:, 0] - centre[0]) <= radii * _CLUSTER_RADIUS
    )
    return nearby_indices[
        np.linalg.norm(sketches[nearby_indices] - centre, axis=1)
        <= radii * _CLUSTER_RADIUS
    ]


def find_candidate_neighbours(
    cluster: DenseCluster, sketches: np.ndarray, tickers: np.ndarray
) -> np.ndarray:
    """Return the indices of all curves that could be peers of one of the cluster's followers."""
    nearby_indices = find_cluster_members(cluster.centre, sketches, radii=2)
    return nearby_indices[tickers[nearby_indices] <= cluster.last_leader]


def find_followers(
    cluster: DenseCluster, sketches: np.ndarray, curves: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the indices of the members whose distance to at least ``k`` leaders rounds to 0."""
    members = find_cluster_members(cluster.centre, sketches)
    return members[
        kth_distance_bound(curves[members], cluster.leaders, k[members])
        < 0.499 * RESOLUTION
    ]
