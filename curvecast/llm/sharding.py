"""Partition ordered groups of documents into shards, minimizing the size of the largest shard.

The prefix sums of the group sizes give the group boundaries as byte offsets. A shard capacity is feasible if greedily
splitting at the last boundary that fits covers all the data, and binary search finds the minimum feasible capacity.
The boundaries may not fit on one machine, so the search runs on a summary and may split anywhere in a gap that
contains unresolved boundaries. This relaxation gives a lower bound on the capacity. The summary is refined around
the split points until all of them are actual boundaries, at which point the capacity is optimal.

Greedy splitting leaves all unused capacity in the last shards. To balance them, a backward greedy pass finds the
earliest feasible offset for each split, and the boundary between the two limits closest to an even split is chosen.
"""

import bisect
import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.frames import hash_text, deduplicate_by_id, text_or_empty
from curvecast.operators.skew import (
    SkewAwareLookup,
    broadcast_if_small,
    with_row_number,
    with_prefix_sum,
)
from curvecast.session import checkpoint

ROW_OVERHEAD_BYTES = 16
CELLS_PER_PASS = 2**14


class BoundarySummary:
    """Known boundary offsets (``points``) and the number of unresolved boundaries in the gap after each (``hidden``)."""

    def __init__(self, total: int, num_groups: int):
        self.points = [0, total]
        self.hidden = [num_groups - 1, 0]
        self._asked = []

    def greedy_ends(self, capacity: int, num_shards: int) -> list[int]:
        """Return each shard's end offset under greedy packing. A group larger than ``capacity`` gets its own shard."""
        ends, total = [0], self.points[-1]
        while len(ends) <= num_shards and ends[-1] < total:
            max_end = min(ends[-1] + capacity, total)
            gap = bisect.bisect_right(self.points, max_end) - 1
            next_point = self.points[bisect.bisect_right(self.points, ends[-1])]
            ends.append(
                max(next_point, max_end if self.hidden[gap] else self.points[gap])
            )
        return ends[1:]

    def least_capacity(self, num_shards: int) -> int:
        total = self.points[-1]
        return bisect.bisect_left(
            range(total),
            True,
            1,
            key=lambda size: self.greedy_ends(size, num_shards)[-1] == total,
        )

    def greedy_reaches(self, num_shards: int) -> list[int]:
        """Return the offsets that must be resolved to confirm that ``least_capacity`` is feasible."""
        capacity = self.least_capacity(num_shards)
        return [
            start + capacity
            for start in [0, *self.greedy_ends(capacity, num_shards)[:-1]]
        ]

    def even_cuts(self, capacity: int, num_shards: int) -> tuple[list[int], list[int]]:
        """Return balanced split points between shards, and the offsets that must be resolved to confirm them."""
        self._asked, ranks = [], list(
            itertools.accumulate((count + 1 for count in self.hidden[:-1]), initial=0)
        )
        rank_by_offset = dict(zip(self.points, ranks))
        splits = []
        for (start, end), count in self._stretches(
            capacity, num_shards, rank_by_offset
        ).items():
            earliest = [end]
            while len(earliest) < count:
                earliest.append(self._around(max(earliest[-1] - capacity, start))[1])
            splits.append(start)
            for remaining in range(count - 1, 0, -1):
                # Each remaining shard needs a group. If that limit is unresolved, probe just before the next known
                # boundary to force refinement.
                point_idx = bisect.bisect_left(ranks, rank_by_offset[end] - remaining)
                latest = min(
                    splits[-1] + capacity,
                    self.points[point_idx]
                    - (ranks[point_idx] > rank_by_offset[end] - remaining),
                )
                target = min(
                    max(
                        splits[-1] + max(1, (end - splits[-1]) // (remaining + 1)),
                        earliest[remaining],
                    ),
                    latest,
                )
                lower, upper = self._around(target)
                use_upper = lower == splits[-1] or (
                    upper <= latest and upper - target < target - lower
                )
                splits.append(upper if use_upper else lower)
        return splits[1:], self._asked

    def _stretches(
        self, capacity: int, num_shards: int, rank_by_offset: dict[int, int]
    ) -> dict[tuple[int, int], int]:
        """Return the shard count for each oversized group and each range between them.

        Spare shards go to the ranges with the most bytes per shard.
        """
        edges = [0, *self.greedy_ends(capacity, num_shards)]
        oversized = [
            i for i in range(len(edges) - 1) if edges[i + 1] - edges[i] > capacity
        ]
        range_bounds = sorted(
            {0, len(edges) - 1, *oversized, *(i + 1 for i in oversized)}
        )
        counts = {
            (edges[first], edges[last]): last - first
            for first, last in itertools.pairwise(range_bounds)
        }
        for _ in range(num_shards - len(edges) + 1):
            splittable = (
                span
                for span, count in counts.items()
                if count < rank_by_offset[span[1]] - rank_by_offset[span[0]]
            )
            counts[
                max(
                    splittable,
                    key=lambda span: (span[1] - span[0]) / (counts[span] + 1),
                )
            ] += 1
        return counts

    def _around(self, offset: int) -> tuple[int, int]:
        """Record ``offset`` as probed and return the nearest boundaries at or below it and at or above it.

        An offset in an unresolved gap is treated as a boundary itself.
        """
        self._asked.append(offset)
        gap = bisect.bisect_right(self.points, offset) - 1
        if self.points[gap] == offset or self.hidden[gap]:
            return offset, offset
        return self.points[gap], self.points[gap + 1]

    def gaps_to_open(self, probe_offsets: np.ndarray, num_buckets: int) -> np.ndarray:
        """Return the unresolved gaps containing ``probe_offsets``, if any, plus the nearest that fit in ``num_buckets``."""
        points = np.array(self.points)
        unresolved_counts = np.array(self.hidden)
        gaps = np.flatnonzero(unresolved_counts)
        padded_probes = np.concatenate([[-np.inf], probe_offsets, [np.inf]])
        next_idx = np.searchsorted(padded_probes, points[gaps], side="right")
        distance = np.minimum(
            padded_probes[next_idx] - points[gaps + 1],
            points[gaps] - padded_probes[next_idx - 1],
        )
        if not (distance < 0).any():
            return gaps[:0]
        nearest = np.argsort(distance, kind="stable")
        return np.sort(
            gaps[
                nearest[
                    (distance[nearest] < 0)
                    | (np.cumsum(unresolved_counts[gaps[nearest]]) <= num_buckets)
                ]
            ]
        )

    def open(self, gaps: np.ndarray, buckets: list[tuple[int, int, int]]) -> None:
        """Refine ``gaps`` using the first boundary, last boundary and boundary count of each bucket within them."""
        unresolved_counts = dict(zip(self.points, self.hidden)) | {
            self.points[gap]: 0 for gap in gaps
        }
        for first, last, count in buckets:
            unresolved_counts |= {last: 0, first: max(0, count - 2)}
        self.points, self.hidden = map(list, zip(*sorted(unresolved_counts.items())))


def _make_bucketizer(edges: np.ndarray) -> Callable[[str], Column]:
    """Return a UDF that maps a value to its bucket index: the number of ascending ``edges`` at or below it."""

    @F.arrow_udf("bigint")
    def bucketize(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, values.to_numpy(), side="right"))

    return bucketize


def _summarize_boundaries(
    starts_df: DataFrame, summary: BoundarySummary, gaps: np.ndarray, num_buckets: int
) -> list[tuple[int, int, int]]:
    """Aggregate the boundaries within ``gaps`` into about ``num_buckets`` buckets, or one per boundary if they fit."""
    points = np.array(summary.points)
    low, high = points[gaps] + 1, points[gaps + 1]
    is_sparse = np.array(summary.hidden)[gaps].sum() <= num_buckets
    width = 1 if is_sparse else int((high - low).sum()) // num_buckets + 1
    in_gaps_df = starts_df.withColumn(
        "gap", _make_bucketizer(np.column_stack([low, high]).ravel())("start")
    ).filter("gap % 2 = 1")
    buckets_df = in_gaps_df.groupBy("gap", F.expr(f"start DIV {width}")).agg(
        F.min("start"), F.max("start"), F.count("*")
    )
    return [row[2:] for row in buckets_df.collect()]


def find_minimax_split_points(
    groups_df: DataFrame, num_shards: int, num_buckets: int = CELLS_PER_PASS
) -> list[int]:
    """Return the start offset of every shard but the first, given materialized groups with ``start`` and ``size``."""
    num_groups, total = groups_df.agg(F.count("*"), F.sum("size")).first()
    if not num_groups:
        return []
    starts_df = groups_df.select("start")
    summary = BoundarySummary(total, num_groups)
    num_shards = min(num_shards, num_groups)

    def try_refine(offsets: list[int]) -> bool:
        if len(gaps := summary.gaps_to_open(np.sort(offsets), num_buckets)):
            summary.open(
                gaps, _summarize_boundaries(starts_df, summary, gaps, num_buckets)
            )
        return len(gaps) > 0

    while try_refine(max_ends := summary.greedy_reaches(num_shards)):
        pass
    while True:
        splits, probe_offsets = summary.even_cuts(max_ends[0], num_shards)
        if not try_refine(probe_offsets):
            return splits


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    carried: dict[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, zero-based ``shard`` and consecutive zero-based ``slot`` in that shard.

    Rows with the same ``group_key``, by default their text, stay together. Groups are ordered by their minimum id, and
    each shard is a contiguous range of groups. A row's size is the UTF-8 byte length of its text plus
    ``ROW_OVERHEAD_BYTES``. An oversized group gets its own shard, and the others are balanced across the remaining
    shards. Shards are empty only if there are too few groups. The columns in ``carried`` are added to the result.

    Null text is grouped with empty text. Duplicate rows and rows with a null id each get a slot, and null ids sort
    first in their group. Ties between groups are broken by hash. Empty input gives empty output. Other columns are
    ignored, regardless of their names.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    carried = carried or {}
    key = (
        text_or_empty()
        if group_key is None
        else F.coalesce(group_key.cast("string"), F.lit(""))
    )
    rows_df = checkpoint(
        docs_df.select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            hash_text(key).alias("group"),
            F.struct(
                F.xxhash64(text_or_empty()),
                *(column.alias(name) for name, column in carried.items()),
            ).alias("more"),
        )
    )
    sizes_df = rows_df.groupBy("group").agg(
        F.min("doc_id").alias("first_id"), F.sum("size").alias("size")
    )
    groups_df = checkpoint(
        with_prefix_sum(sizes_df, [], ["first_id", "group"], "size", "start")
    )
    shard = _make_bucketizer(
        np.array(find_minimax_split_points(groups_df, num_shards), np.int64)
    )("start").cast("int")
    shard_lookup_df = checkpoint(
        groups_df.select("group", "start", shard.alias("shard"))
    )
    assigned_df = SkewAwareLookup(shard_lookup_df, "group").attach_to(rows_df, "doc_id")
    numbered_df = with_row_number(
        assigned_df, ["shard"], ["start", "doc_id", "more"], "slot"
    )
    passthrough_cols = [F.col("more")[name].alias(name) for name in carried]
    return numbered_df.select(
        "doc_id", "size", "shard", (F.col("slot") - 1).alias("slot"), *passthrough_cols
    )


def write_shards(
    docs_df: DataFrame,
    output_dir: str,
    num_shards: int,
    group_key: Column | None = None,
) -> None:
    """Write the rows as Parquet files under ``<output_dir>/shard=<n>``, each holding a contiguous ``slot`` range.

    Rows are assigned by ``assign_shards`` and keep all their columns, except that existing ``shard`` and ``slot``
    columns are replaced. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    """
    docs_df = deduplicate_by_id(docs_df)
    assignments_df = checkpoint(
        assign_shards(docs_df, num_shards, group_key).select("doc_id", "shard", "slot")
    )
    sharded_df = docs_df.drop("shard", "slot").join(
        broadcast_if_small(assignments_df), "doc_id"
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
