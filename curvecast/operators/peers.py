"""Exact k-nearest-neighbour search over curves for many targets, without an all-pairs comparison.

The search is a two-pass nearest-neighbour join (based on Lu, Shen, Chen and Ooi, "Efficient Processing
of k Nearest Neighbor Joins using MapReduce", 2012):

1. Curves are partitioned into balanced cells of similar curves. Each target uses its home cell to compute a
   search radius that is guaranteed to contain its shortlist.
2. Each target searches only the cells that intersect its radius. Their number grows with the pool, so adjacent
   cells are grouped into a *region*, which receives each target once and returns only its top matches. In a dense
   cluster, where all distances tie, only the first tickers by name are searched (see :mod:`curvecast.kernels.crowds`).

A *pool* has the columns ``space``, ``ticker``, ``ratios``, ``mean_close`` and ``shortlist``. Every row is a
candidate; rows with a ``shortlist`` above 0 are also targets. Curves are compared only within a ``space``,
which lets one search cover several window lengths, measures or days. The number of spaces must not grow
with the data, because one row per space is broadcast. The ``ratios`` may be packed without affecting results (see
:mod:`curvecast.kernels.packed_curves`).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.functions.arrays import hash_arrays
from curvecast.functions.curves import round_distance
from curvecast.kernels.batches import (
    group_indices_by_value,
    runs,
    to_arrow_array,
    to_list_array,
    to_matrix,
)
from curvecast.kernels.cells import (
    find_cells_in_range,
    assign_cells,
    build_layout,
    compute_sketches,
)
from curvecast.kernels.crowds import (
    DenseCluster,
    crowd_centres,
    find_followers,
    find_cluster_members,
    find_candidate_neighbours,
)
from curvecast.kernels.distances import (
    RESOLUTION,
    select_top_k_pairs,
    close_pairs,
    kth_distance_bound,
)
from curvecast.kernels.packed_curves import WINDOW_BYTES, to_curve_matrix
from curvecast.operators.skew import SkewAwareLookup, apply_to_tiles, with_row_number
from curvecast.session import checkpoint
from curvecast.settings import SHORTLIST

POOL_COLUMNS = ["space", "ticker", "ratios", "mean_close", "shortlist"]

# Spark only pushes a rank limit below the shuffle for up to 1,000 rows, so longer shortlists are searched separately.
LONGEST_TRIMMED = 999

_SAMPLES_PER_CELL = 16
_LEADERS_PER_RANK = 8
_MAX_LEADER_VALUES = 4_000_000
_MIN_DUPLICATE_FRACTION = 0.1
_PAIRS_PER_TILE = 8_000_000
_REGIONS_PER_SPACE = 8
_REGIONS_PER_CORE = 4
_MAX_REGION_VALUES = 16_000_000
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class SearchSettings:
    """Partitioning settings for the search. When ``reach`` is 1, none of them affect the result.

    Attributes:
        min_cell, max_cell: bounds on curves per cell. Small pools use small cells to keep all cores busy.
        max_sample: maximum number of sketches (128 bytes each) collected to build the cell layout. It also
            caps the number of cells; beyond that, cells grow with the pool and are searched in tiles.
        tile_rows: approximate maximum number of candidates a task holds at once per cell of a region.
        reach: fraction of a target's squared radius within which cells are searched. Below 1 the search is
            approximate: each returned distance is at most the true distance at that rank divided by ``reach``.
    """

    min_cell: int = 128
    max_cell: int = 2048
    max_sample: int = 500_000
    tile_rows: int = 4096
    reach: float = 1.0


# Similar curves differ mostly in fine detail, so they almost always fall in adjacent cells.
APPROXIMATE_SEARCH = SearchSettings(reach=0.2)


def build_search_pool(
    curves: DataFrame,
    shortlist: int = SHORTLIST,
    targets: DataFrame | Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build and checkpoint a search pool from ``curves``, retaining the extra columns in ``keep``.

    By default every ticker is a target. A ``targets`` DataFrame must be unique on ``ticker`` (and optionally
    ``space``) and may set a per-target ``shortlist``. Passing a predicate on the curves instead avoids the join.
    """
    if "space" not in curves.columns:
        curves = curves.withColumn("space", F.lit(0))
    if targets is None:
        pool = curves.withColumn("shortlist", F.lit(shortlist))
    elif isinstance(targets, Column):
        pool = curves.withColumn("shortlist", F.when(targets, shortlist).otherwise(0))
    else:
        shortlists = (
            targets
            if "shortlist" in targets.columns
            else targets.withColumn("shortlist", F.lit(shortlist))
        )
        pool = curves.join(
            shortlists, shortlists.drop("shortlist").columns, "left"
        ).fillna(0, "shortlist")
    return checkpoint(pool.select(*POOL_COLUMNS, *keep))


@dataclass(frozen=True)
class _CellIndex:
    """A pool's cell layouts and the statistics collected while building them."""

    layouts: Broadcast
    per_region: int
    oversize: int
    longest_shortlist: int
    longest_curve: int
    twin_share: float
    crowd_centres: list[tuple[object, np.ndarray]]

    @property
    def leaders_per_crowd(self) -> int:
        return min(_LEADERS_PER_RANK * (self.longest_shortlist + 1), LONGEST_TRIMMED)

    @property
    def most_crowds(self) -> int:
        return _MAX_LEADER_VALUES // (self.leaders_per_crowd * self.longest_curve)

    @property
    def merges_twins(self) -> bool:
        """Whether to deduplicate curves before searching.

        Deduplication shuffles the whole pool, so a small fraction of duplicates is handled as dense clusters if possible.
        """
        return self.twin_share > (
            _MIN_DUPLICATE_FRACTION
            if len(self.crowd_centres) <= self.most_crowds
            else 0
        )


def _is_packed(curves: DataFrame) -> bool:
    return dict(curves.dtypes)["ratios"] == "binary"


def _curve_length(curves: DataFrame) -> Column:
    if _is_packed(curves):
        return F.conv(F.hex(F.substring("ratios", 1, WINDOW_BYTES)), 16, 10).cast("int")
    return F.size("ratios")


def _curve_shape_key(curves: DataFrame) -> Column:
    """A key that equal curves share. Those of proportional prices are equal but for their last bits."""

    @F.arrow_udf("array<double>")
    def unpack_curves(packed: pa.Array) -> pa.Array:
        return to_arrow_array(to_curve_matrix(packed))

    ratios = unpack_curves("ratios") if _is_packed(curves) else F.col("ratios")
    return hash_arrays(F.transform(ratios, lambda ratio: F.rint(ratio * 1e12)))


def _group_by_space(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, pa.RecordBatch, np.ndarray]]:
    """Yield ``(space, rows, sketches)`` for each space in each batch."""
    for batch in batches:
        for space, indices in group_indices_by_value(batch["space"]):
            rows = batch.take(indices)
            yield space, rows, compute_sketches(to_curve_matrix(rows["ratios"]))


def _sample_sketches(pool: DataFrame, downsample_factor: int) -> pa.Table:
    """Collect sketches for a deterministic sample of the pool. The sample only determines cell boundaries."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, sketches in _group_by_space(batches):
            yield rows.drop_columns("ratios").append_column(
                "sketch", to_arrow_array(sketches)
            )

    sampled = pool.filter(
        F.xxhash64("ticker", "space") / 2.0**64 + 0.5 <= 1 / downsample_factor
    ).select(
        "space",
        F.xxhash64("ticker").alias("salt"),
        F.xxhash64("space", _curve_shape_key(pool)).alias("shape"),
        "ratios",
    )
    return sampled.mapInArrow(
        sketch_batches, f"{sampled.drop('ratios').schema.toDDL()}, sketch array<double>"
    ).toArrow()


def _build_cell_index(pool: DataFrame, settings: SearchSettings) -> _CellIndex:
    row_count, max_shortlist, max_curve_len = pool.agg(
        F.count("*"), F.max("shortlist"), F.max(_curve_length(pool))
    ).first()
    cell_size = min(max(row_count // 16, settings.min_cell), settings.max_cell)
    downsample_factor = max(
        math.ceil(cell_size / _SAMPLES_PER_CELL),
        math.ceil(1.1 * row_count / settings.max_sample),
    )
    sample = _sample_sketches(pool, downsample_factor).sort_by(
        [("space", "ascending"), ("salt", "ascending")]
    )
    layouts, clusters, cell_count = {}, [], 0
    for space, indices in group_indices_by_value(sample["space"].combine_chunks()):
        rows = sample.take(indices)
        sketches, cell_ids = to_matrix(rows["sketch"]), range(
            max(1, round(len(rows) / _SAMPLES_PER_CELL))
        )
        layouts[space] = build_layout(sketches, rows["salt"].to_numpy(), cell_ids)
        clusters += [
            (count, space, centre)
            for count, centre in crowd_centres(sketches, 2 * _SAMPLES_PER_CELL)
        ]
        cell_count += len(cell_ids)
    shape_counts = np.unique(sample["shape"].to_numpy(), return_counts=True)[1]
    sc = pool.sparkSession.sparkContext
    region_count = max(
        _REGIONS_PER_SPACE * len(layouts), _REGIONS_PER_CORE * sc.defaultParallelism
    )
    return _CellIndex(
        layouts=sc.broadcast(layouts),
        per_region=math.ceil(cell_count / region_count),
        oversize=max(1, downsample_factor * _SAMPLES_PER_CELL // settings.max_cell),
        longest_shortlist=min(max_shortlist or 0, row_count),
        longest_curve=max_curve_len or 1,
        twin_share=shape_counts[shape_counts > _SAMPLES_PER_CELL].sum()
        / max(1, len(sample)),
        crowd_centres=[
            cluster[1:] for cluster in sorted(clusters, key=lambda cluster: -cluster[0])
        ],
    )


def _find_dense_clusters(
    points: DataFrame, cell_index: _CellIndex
) -> list[tuple[object, tuple]]:
    """Return the space and :class:`DenseCluster` fields of the largest clusters that fit in a fixed-size broadcast.

    Remaining clusters are searched as ordinary curves, which is slower but gives the same result.
    """
    leader_count = cell_index.leaders_per_crowd
    centres = cell_index.crowd_centres[: cell_index.most_crowds]
    if not centres:
        return []

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows, sketches in _group_by_space(batches):
            for cluster_id, (cluster_space, centre) in enumerate(centres):
                if cluster_space == space and len(
                    members := find_cluster_members(centre, sketches)
                ):
                    yield rows.take(members).append_column(
                        "crowd", pa.repeat(cluster_id, len(members))
                    )

    curves = points.select("space", "ticker", "ratios")
    rank = F.row_number().over(Window.partitionBy("crowd").orderBy("ticker"))
    ranked = curves.mapInArrow(
        assign_clusters, f"{curves.schema.toDDL()}, crowd bigint"
    ).withColumn("place", rank)
    leaders = ranked.filter(F.col("place") <= leader_count).toArrow()
    clusters = []
    for cluster_id, indices in sorted(
        group_indices_by_value(leaders["crowd"].combine_chunks()),
        key=lambda group: group[0],
    ):
        (space, centre), cluster_leaders = centres[cluster_id], leaders.take(indices)
        clusters.append(
            (
                space,
                (
                    centre,
                    to_curve_matrix(cluster_leaders["ratios"]),
                    max(cluster_leaders["ticker"].to_pylist()),
                ),
            )
        )
    return clusters


def _with_home_cell(points: DataFrame, cell_index: _CellIndex) -> DataFrame:
    """Add a ``cell`` column with each curve's home cell."""
    layouts = cell_index.layouts

    def assign_home_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for space, rows, sketches in _group_by_space(batches):
            home_cells = assign_cells(
                layouts.value.get(space, 0), sketches, rows["salt"].to_numpy()
            )
            yield rows.drop_columns("salt").append_column("cell", pa.array(home_cells))

    return points.withColumn("salt", F.xxhash64("ticker")).mapInArrow(
        assign_home_cells, f"{points.schema.toDDL()}, cell int"
    )


def _iter_nearby_dense_clusters(
    crowds: Broadcast, space: object, sketches: np.ndarray
) -> Iterator[tuple[int, DenseCluster]]:
    """Yield ``(cell ID, cluster)`` for each dense cluster the curves may be routed to as targets or candidates."""
    for cluster_id, (cluster_space, fields) in enumerate(crowds.value, 1):
        if cluster_space == space and len(
            find_cluster_members(
                (cluster := DenseCluster(*fields)).centre, sketches, radii=2
            )
        ):
            yield -cluster_id, cluster


def _route_to_cells(
    points: DataFrame,
    cell_index: _CellIndex,
    reach: float,
    radius: float | None = None,
    crowds: Broadcast | None = None,
) -> DataFrame:
    """First pass: add ``cell``, the squared search ``radius`` and ``visits``, the cells each target must search.

    ``stays`` lists the cells in which a curve is a candidate: its home cell and those of any dense clusters
    whose targets may select it as a neighbour.
    """
    layouts = cell_index.layouts
    crowds = crowds or points.sparkSession.sparkContext.broadcast(
        _find_dense_clusters(points, cell_index) if radius is None else []
    )

    def route_group(rows: pa.Table) -> pa.Table:
        curves = to_curve_matrix(rows["ratios"])
        shortlist = rows["shortlist"].to_numpy().astype(np.int64)
        space = rows["space"][0].as_py()
        sketches = compute_sketches(curves)
        needs_range_search = shortlist > 0
        target_routes = []
        candidate_routes = [(np.arange(len(rows)), rows["cell"].to_numpy())]
        for cell_id, cluster in _iter_nearby_dense_clusters(crowds, space, sketches):
            # Request one extra neighbour because each target matches itself.
            covered_idx = find_followers(cluster, sketches, curves, shortlist + 1)
            target_routes.append(
                (covered_idx[needs_range_search[covered_idx]], cell_id)
            )
            candidate_routes.append(
                (
                    find_candidate_neighbours(
                        cluster, sketches, rows["ticker"].to_numpy()
                    ),
                    cell_id,
                )
            )
            needs_range_search[covered_idx] = False
        targets = np.flatnonzero(needs_range_search)
        radii = np.full(len(rows), RESOLUTION + (radius or 0.0))
        if radius is None:
            radii[targets] += kth_distance_bound(
                curves[targets], curves, shortlist[targets] + 1
            )
        query_idx, cell_ids = find_cells_in_range(
            layouts.value.get(space, 0), sketches[targets], radii[targets] * reach
        )
        return (
            rows.append_column("radius", pa.array(radii))
            .append_column(
                "visits",
                _cells_by_row(
                    [*target_routes, (targets[query_idx], cell_ids)], len(rows)
                ),
            )
            .append_column("stays", _cells_by_row(candidate_routes, len(rows)))
        )

    salted = _with_home_cell(points, cell_index).withColumn(
        "part", F.pmod(F.hash("ticker"), F.lit(cell_index.oversize))
    )
    schema = (
        f"{salted.schema.toDDL()}, radius double, visits array<int>, stays array<int>"
    )
    return checkpoint(
        salted.groupBy("cell", "space", "part").applyInArrow(route_group, schema)
    )


def _cells_by_row(
    routes: list[tuple[np.ndarray, np.ndarray | int]], row_count: int
) -> pa.Array:
    """Group ``(row indices, cell IDs)`` pairs into one list of cell IDs for each of ``row_count`` rows."""
    row_idx, cell_ids = np.hstack([np.broadcast_arrays(*route) for route in routes])
    return to_list_array(
        cell_ids[np.argsort(row_idx, kind="stable")].astype(np.int32),
        np.bincount(row_idx, minlength=row_count),
    )


def _cells_per_region(cell_index: _CellIndex, tile_rows: int) -> int:
    """Return the number of cells per region. Regions grow with the pool while their curves and pairs fit in a task."""
    max_rows = min(
        _MAX_REGION_VALUES // cell_index.longest_curve,
        _PAIRS_PER_TILE // (cell_index.longest_shortlist + 1),
    )
    return max(
        1, min(cell_index.per_region, max_rows // (tile_rows * cell_index.oversize))
    )


def _search_regions(
    routed: DataFrame, candidates: DataFrame, cell_index: _CellIndex, tile_rows: int
) -> DataFrame:
    """Second pass: find each target's nearest candidates in every region it is routed to, including self-matches."""
    target_cols = ["space", "target", "target_mean", "shortlist"]
    region_size = _cells_per_region(cell_index, tile_rows)

    def search_tile(target_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        candidate_rows = candidate_rows.sort_by(
            [("cell", "ascending"), ("ticker", "ascending")]
        )
        curves = to_curve_matrix(target_rows["ratios"])
        radii = target_rows["radius"].to_numpy()
        k = target_rows["shortlist"].to_numpy().astype(np.int64) + 1
        cell_lists = target_rows["visits"].combine_chunks()
        parent_idx = cell_lists.value_parent_indices().to_numpy()
        cell_ids = cell_lists.flatten().to_numpy()

        def iter_pairs_by_cell() -> Iterator[tuple]:
            for cell_id, row_slice in runs(candidate_rows["cell"].combine_chunks()):
                if len(cell_targets := parent_idx[cell_ids == cell_id]):
                    cell_curves = to_curve_matrix(candidate_rows["ratios"][row_slice])
                    query_idx, match_idx, distances = close_pairs(
                        curves[cell_targets],
                        cell_curves,
                        k[cell_targets],
                        radii[cell_targets],
                    )
                    yield cell_targets[
                        query_idx
                    ], row_slice.start + match_idx, distances

        target_idx, candidate_idx, distances = select_top_k_pairs(
            iter_pairs_by_cell(), k
        )
        pairs = target_rows.select(target_cols).take(target_idx)
        for name in ("ticker", "mean_close"):
            pairs = pairs.append_column(name, candidate_rows[name].take(candidate_idx))
        is_same_cell = (
            target_rows["cell"].to_numpy()[target_idx]
            == candidate_rows["cell"].to_numpy()[candidate_idx]
        )
        return pairs.append_column("ssd", pa.array(distances)).append_column(
            "at_home", pa.array(is_same_cell)
        )

    def cell_to_region(cell_id: Column) -> Column:
        """Map a cell to its region. Dense-cluster cells (negative IDs) have no adjacent cells, so each is its own region."""
        return F.when(cell_id < 0, cell_id).otherwise(F.floor(cell_id / region_size))

    cells_in_region = F.filter(
        "visits", lambda cell_id: cell_to_region(cell_id) == F.col("region")
    )
    region_targets = (
        routed.withColumn(
            "region", F.explode(F.array_distinct(F.transform("visits", cell_to_region)))
        )
        .withColumns({"target_mean": F.col("mean_close"), "visits": cells_in_region})
        .select(*target_cols, "region", "cell", "visits", "ratios", "radius")
    )
    region_candidates = candidates.select(
        "space", F.explode("stays").alias("cell"), "ticker", "mean_close", "ratios"
    )
    region_candidates = region_candidates.withColumn(
        "region", cell_to_region(F.col("cell"))
    )
    match_schema = "ticker string, mean_close double, ssd double, at_home boolean"
    schema = f"{region_targets.select(*target_cols).schema.toDDL()}, {match_schema}"
    # More targets per tile means less candidate replication, but the resulting pairs must fit in memory.
    max_targets = min(
        max(8, region_size) * tile_rows,
        _PAIRS_PER_TILE // min(cell_index.longest_shortlist + 1, tile_rows),
    )
    tile_shape = (max_targets, region_size * tile_rows)
    pairs = apply_to_tiles(
        region_targets,
        region_candidates,
        ["space", "region"],
        ("target", "ticker"),
        search_tile,
        schema,
        tile_shape,
    )
    return pairs.withColumn("ssd", round_distance("ssd"))


def _run_search(
    points: DataFrame, cell_index: _CellIndex, settings: SearchSettings
) -> DataFrame:
    routed = _route_to_cells(points, cell_index, settings.reach)
    return _search_regions(routed, routed, cell_index, settings.tile_rows)


def _top_k_per_target(
    pairs: DataFrame, max_shortlist: int, extra: int = 0
) -> DataFrame:
    """Keep each target's top ``shortlist + extra`` pairs. The constant limit lets tasks prune rows before the shuffle."""
    by_distance = Window.partitionBy("target", "space").orderBy("ssd", "ticker")
    rank = F.col("place")
    return pairs.withColumn("place", F.row_number().over(by_distance)).filter(
        (rank <= max_shortlist + extra) & (rank - extra <= F.col("shortlist"))
    )


def _search_once_per_curve(
    pool: DataFrame, max_shortlist: int, settings: SearchSettings
) -> DataFrame:
    """Search a pool with many duplicate curves, such as those of halted tickers.

    Only the first few tickers in a group of duplicates can be selected, and the whole group shares one search result.
    """
    keyed = pool.withColumn(
        "twins", F.concat_ws(":", _curve_shape_key(pool), "shortlist", "space")
    )
    duplicate_rank = F.col("twin_no")
    pruned = checkpoint(
        keyed.withColumn(
            "twin_no",
            F.row_number().over(Window.partitionBy("twins").orderBy("ticker")),
        )
        .filter(duplicate_rank <= max_shortlist + 1)
        .withColumn(
            "shortlist", F.when(duplicate_rank == 1, F.col("shortlist")).otherwise(0)
        )
        .select(*POOL_COLUMNS, F.col("twins").alias("target"))
    )
    pairs = _run_search(pruned, _build_cell_index(pruned, settings), settings)
    group_peers = _top_k_per_target(pairs, max_shortlist, extra=1).selectExpr(
        "target AS twins", "ticker", "mean_close", "ssd"
    )
    targets = keyed.filter("shortlist > 0").selectExpr(
        "twins", "space", "ticker AS target", "mean_close AS target_mean", "shortlist"
    )
    return SkewAwareLookup(checkpoint(group_peers), "twins").attach_to(
        targets, "target"
    )


def _price_gap() -> Column:
    return F.abs(F.col("mean_close") - F.col("target_mean")).alias("price_gap")


def _with_target_columns(pool: DataFrame, condition: Column | None = None) -> DataFrame:
    """Copy ``ticker`` to ``target`` and set ``shortlist`` to 0 for rows that fail the optional ``condition``."""
    shortlist = (
        F.col("shortlist")
        if condition is None
        else F.when(condition, F.col("shortlist")).otherwise(0)
    )
    return pool.select(*POOL_COLUMNS).withColumns(
        {"shortlist": shortlist, "target": F.col("ticker")}
    )


def find_nearest_peers(
    pool: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each target's ``shortlist`` nearest other tickers by rounded distance, breaking ties by ticker.

    The output columns are ``space``, ``target``, ``place`` (1-based rank), ``ticker``, ``ssd`` and ``price_gap``.
    """
    cell_index = _build_cell_index(pool, settings)
    is_long = F.col("shortlist") > LONGEST_TRIMMED
    max_shortlist = cell_index.longest_shortlist
    has_long_shortlists = cell_index.longest_shortlist > LONGEST_TRIMMED
    regular_pool = _with_target_columns(pool, ~is_long if has_long_shortlists else None)
    if has_long_shortlists:
        max_shortlist = regular_pool.agg(F.max("shortlist")).first()[0]
    if cell_index.merges_twins:
        pairs = _search_once_per_curve(regular_pool, max_shortlist, settings)
    else:
        pairs = _run_search(
            regular_pool, replace(cell_index, longest_shortlist=max_shortlist), settings
        )
    peers = _top_k_per_target(pairs.filter("target <> ticker"), max_shortlist)
    columns = [
        "space",
        "target",
        F.col("place").cast("int"),
        "ticker",
        "ssd",
        _price_gap(),
    ]
    if not has_long_shortlists:
        return peers.select(*columns)

    long_shortlist_pairs = checkpoint(
        _run_search(_with_target_columns(pool, is_long), cell_index, settings).filter(
            "target <> ticker"
        )
    )
    ranked = with_row_number(
        long_shortlist_pairs, ["target", "space"], ["ssd", "ticker"], "place"
    ).filter("place <= shortlist")
    return peers.select(*columns).union(ranked.select(*columns))


def find_nearest_peers_by_space(
    curves: DataFrame, shortlist: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``target``, ``ticker`` and ``ssd`` as in :func:`find_nearest_peers`, for all curves in any number of spaces.

    A space that fits in one cell needs no routing, so only larger spaces go through the two-pass search.
    """

    def search_space(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ticker")
        ratios = to_curve_matrix(rows["ratios"])
        tickers = rows["ticker"]
        limits = np.full(len(rows), shortlist + 1), np.full(len(rows), math.inf)
        target_idx, peer_idx, distances = close_pairs(ratios, ratios, *limits)
        return pa.table(
            {
                "target": tickers.take(target_idx),
                "ticker": tickers.take(peer_idx),
                "ssd": distances,
            }
        )

    points = build_search_pool(curves, shortlist)
    space_counts = checkpoint(points.groupBy("space").count().filter("count > 1"))
    with_counts = checkpoint(
        SkewAwareLookup(space_counts, "space").attach_to(points, "ticker", "inner")
    )
    small_df = with_counts.filter(F.col("count") <= settings.max_cell)
    large_df = with_counts.filter(F.col("count") > settings.max_cell)
    pairs = small_df.groupBy("space").applyInArrow(
        search_space, "target string, ticker string, ssd double"
    )
    pairs = pairs.withColumns(
        {"ssd": round_distance("ssd"), "space": F.lit(0), "shortlist": F.lit(shortlist)}
    )
    peers = _top_k_per_target(pairs.filter("target <> ticker"), shortlist).select(
        "target", "ticker", "ssd"
    )
    return (
        peers
        if large_df.isEmpty()
        else peers.union(find_nearest_peers(large_df, settings).select(*peers.columns))
    )


def _count_routed_comparisons(routed: DataFrame, candidates: DataFrame) -> int:
    target_counts, candidate_counts = (
        df.select("space", F.explode(cells_col).alias("cell"))
        .groupBy("space", "cell")
        .agg(F.count("*").alias(cells_col))
        for df, cells_col in ((routed, "visits"), (candidates, "stays"))
    )
    return (
        target_counts.join(candidate_counts, ["space", "cell"])
        .agg(F.sum(F.col("visits") * F.col("stays")))
        .first()[0]
        or 0
    )


def count_comparisons(
    pool: DataFrame, settings: SearchSettings = SearchSettings()
) -> int:
    """Count the curve pairs the second pass would compare, to estimate the cost of a pool or setting."""
    routed = _route_to_cells(
        _with_target_columns(pool), _build_cell_index(pool, settings), settings.reach
    )
    return _count_routed_comparisons(routed, routed)


def _route_to_candidates(
    targets: DataFrame, candidates: DataFrame, shortlist: int, settings: SearchSettings
) -> tuple[DataFrame, DataFrame, _CellIndex]:
    """Return the targets with a ``visits`` column, the eligible candidates with a ``stays`` column, and the cell index."""
    duplicate_rank = F.row_number().over(Window.partitionBy("twins").orderBy("ticker"))
    ranked = candidates.withColumn("twins", _curve_shape_key(candidates)).withColumn(
        "twin_no", duplicate_rank
    )
    pool = _with_target_columns(
        build_search_pool(ranked.filter(F.col("twin_no") <= shortlist), shortlist=0)
    )
    cell_index = replace(_build_cell_index(pool, settings), longest_shortlist=shortlist)
    layouts = cell_index.layouts
    clusters = pool.sparkSession.sparkContext.broadcast(
        _find_dense_clusters(pool, cell_index)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows, sketches in _group_by_space(batches):
            target_routes = []
            needs_range_search = np.ones(len(rows), bool)
            for cell_id, cluster in _iter_nearby_dense_clusters(
                clusters, space, sketches
            ):
                covered_idx = find_followers(
                    cluster,
                    sketches,
                    to_curve_matrix(rows["ratios"]),
                    np.full(len(rows), shortlist),
                )
                target_routes.append(
                    (covered_idx[needs_range_search[covered_idx]], cell_id)
                )
                needs_range_search[covered_idx] = False
            remaining_idx = np.flatnonzero(needs_range_search)
            radii = rows["radius"].to_numpy()
            query_idx, cell_ids = find_cells_in_range(
                layouts.value.get(space, 0),
                sketches[remaining_idx],
                radii[remaining_idx],
            )
            yield rows.append_column(
                "visits",
                _cells_by_row(
                    [*target_routes, (remaining_idx[query_idx], cell_ids)], len(rows)
                ),
            )

    radius = (
        F.nanvl(F.coalesce("max_ssd", F.lit(math.inf)), F.lit(math.inf)) + RESOLUTION
    )
    queries = targets.withColumn("radius", radius).selectExpr(
        "0 AS space",
        "-1 AS cell",
        "ticker AS target",
        "mean_close",
        f"{shortlist:d} AS shortlist",
        "ratios",
        "radius",
    )
    routed = checkpoint(
        queries.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, visits array<int>"
        )
    )
    return (
        routed,
        _route_to_cells(pool, cell_index, settings.reach, crowds=clusters),
        cell_index,
    )


def find_peers_among(
    targets: DataFrame,
    candidates: DataFrame,
    shortlist: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return a superset of each target's ``shortlist`` nearest candidates within its rounded distance ``max_ssd``.

    Both inputs are curves and must have disjoint tickers. The output columns are ``target``, ``ticker``, ``ssd`` and
    ``price_gap``. In a dense cluster of duplicate or tied candidates, only the first tickers by name are compared.
    """
    pairs = _search_regions(
        *_route_to_candidates(targets, candidates, shortlist, settings),
        settings.tile_rows,
    )
    return pairs.select("target", "ticker", "ssd", _price_gap())


def count_comparisons_among(
    targets: DataFrame,
    candidates: DataFrame,
    shortlist: int,
    settings: SearchSettings = SearchSettings(),
) -> int:
    """Count the curve pairs that :func:`find_peers_among` would compare."""
    return _count_routed_comparisons(
        *_route_to_candidates(targets, candidates, shortlist, settings)[:2]
    )


def find_pairs_within_distance(
    curves: DataFrame, max_ssd: float, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return all unique ticker pairs whose rounded distance is at most ``max_ssd``, with no limit on their number."""
    pool = build_search_pool(curves, _UNLIMITED)
    cell_index = _build_cell_index(pool, settings)
    routed = _route_to_cells(
        _with_target_columns(pool), cell_index, reach=1.0, radius=max_ssd
    )
    # Distance is symmetric, so each pair of cells only needs to be searched from the lower cell ID.
    forward_routed = routed.withColumn(
        "visits", F.filter("visits", lambda cell_id: cell_id >= F.col("cell"))
    )
    is_canonical_pair = ~F.col("at_home") | (F.col("target") < F.col("ticker"))
    return (
        _search_regions(forward_routed, routed, cell_index, settings.tile_rows)
        .filter(is_canonical_pair & (F.col("ssd") <= max_ssd))
        .select(
            F.least("target", "ticker").alias("ticker_a"),
            F.greatest("target", "ticker").alias("ticker_b"),
            "ssd",
            _price_gap(),
        )
    )
