"""Tests that splitting ordered groups into shards minimises the maximum shard size."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curvecast.llm import queries
from curvecast.llm.sharding import (
    BoundarySummary,
    assign_shards,
    find_minimax_split_points,
    write_shards,
)
from curvecast.llm.words import lengths_to_offsets
from tests.compare import column_values, grouped, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_corpus_query,
    documents,
)


def optimal_max_shard_size(sizes: list[int], shards: int) -> int:
    """Return the smallest achievable maximum shard size, using dynamic programming over all split points."""
    best = ends = lengths_to_offsets(sizes)
    for _ in range(shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - ends[: i + 1]).min()
                for i, end in enumerate(ends)
            ]
        )
    return int(best[-1])


def shard_sizes(rows: list[dict]) -> list[int]:
    shards = grouped(rows, "shard", "slot")
    assert all(
        column_values(shard_rows, "slot").tolist() == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [column_values(shards[shard], "size").sum() for shard in range(len(shards))]


@pytest.mark.parametrize(
    ("sizes", "shards", "cells"),
    [
        pytest.param(
            [random.Random(seed).randrange(1, 99) for seed in range(400)],
            7,
            32,
            id="a coarse outline",
        ),
        pytest.param(
            [int(random.Random(seed).paretovariate(0.8)) for seed in range(200)],
            9,
            40,
            id="a heavy tail",
        ),
        pytest.param([5] * 41, 40, 1000, id="shards left over"),
        pytest.param([3, 4], 5, 1000, id="too few groups"),
        pytest.param([3, 4], 1, 1000, id="one shard"),
    ],
)
def test_split_points_are_optimal_with_no_empty_shards(spark, sizes, shards, cells):
    starts = lengths_to_offsets(sizes).tolist()
    groups_df = spark.createDataFrame(
        list(zip(starts, sizes)), "start bigint, size bigint"
    ).coalesce(2)
    split_points = find_minimax_split_points(groups_df, shards, cells)
    loads = np.diff([0, *split_points, starts[-1]])
    assert (
        set(split_points) <= set(starts)
        and len(loads) == min(shards, len(sizes))
        and loads.min() > 0
    )
    assert loads.max() == optimal_max_shard_size(sizes, shards)


def balanced_shard_loads(sizes: list[int], shards: int) -> tuple[list[int], int]:
    """Return the shard loads and capacity computed from a summary that includes every group boundary."""
    starts = lengths_to_offsets(sizes).tolist()
    summary = BoundarySummary(sum(sizes), len(sizes))
    summary.open([0], [(start, start, 1) for start in starts[1:-1]])
    capacity = summary.least_capacity(shards)
    return (
        np.diff([0, *summary.even_cuts(capacity, shards)[0], starts[-1]]).tolist(),
        capacity,
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 200), min_size=1, max_size=40),
    st.integers(1, 12),
)
def test_balancing_exceeds_capacity_only_for_oversized_groups(sizes, shards):
    loads, capacity = balanced_shard_loads(sizes, min(shards, len(sizes)))
    assert (
        set(lengths_to_offsets(loads)) <= set(lengths_to_offsets(sizes))
        and len(loads) == min(shards, len(sizes))
        and min(loads) > 0
    )
    assert max(loads) == optimal_max_shard_size(sizes, shards)
    assert [load for load in loads if load > capacity] == [
        size for size in sizes if size > capacity
    ]


@pytest.mark.parametrize("count", [40, 41, 79, 401, 439, 1234])
def test_shards_of_equal_sized_groups_differ_by_at_most_one_group(count):
    assert set(balanced_shard_loads([7] * count, 40)[0]) == {
        count // 40 * 7,
        -(-count // 40) * 7,
    }


def test_spare_shards_are_allocated_on_both_sides_of_oversized_group():
    loads = balanced_shard_loads([1] * 101 + [500] + [1] * 301, 41)[0]
    assert loads.index(500) == 10 and set(loads) == {10, 11, 500}


def test_coarse_boundary_summary_does_not_change_split_points(spark):
    sizes = [random.Random(seed).randrange(1, 99) for seed in range(3000)]
    starts = lengths_to_offsets(sizes).tolist()
    groups_df = spark.createDataFrame(
        list(zip(starts, sizes)), "start bigint, size bigint"
    ).coalesce(2)
    loads = np.diff(
        [0, *find_minimax_split_points(groups_df, 9, 64), starts[-1]]
    ).tolist()
    assert loads == balanced_shard_loads(sizes, 9)[0] and max(loads) - min(
        loads
    ) < 2 * max(sizes)


def test_trailing_shards_are_not_underfilled(spark):
    rows = rows_of(
        assign_shards(
            documents(spark, {doc_id: f"{doc_id:04d}" for doc_id in range(401)}), 40
        )
    )
    assert Counter(shard_sizes(rows)) == {200: 39, 220: 1}


def test_oversized_group_is_isolated_and_other_shards_are_balanced(spark, at_scale):
    texts = {
        doc_id: "copy" if doc_id % 3 == 0 else f"{doc_id:04d}" for doc_id in range(300)
    }
    assert shard_sizes(rows_of(assign_shards(documents(spark, texts), 6))) == [
        2000,
        800,
        800,
        800,
        800,
        800,
    ]


def test_supports_custom_grouping_key(spark):
    docs_df = documents(
        spark, dict.fromkeys(range(6), "text"), ["b", "a", None, "a", "b", None]
    )
    actual = collect_by_doc_id(assign_shards(docs_df, 3, F.col("source")))
    assignments = [(row["shard"], row["slot"]) for _, row in sorted(actual.items())]
    assert assignments == [(0, 0), (1, 0), (2, 0), (1, 1), (0, 1), (2, 1)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = rows_of(assign_shards(odd_docs, 4))
    assert len(shard_sizes(rows)) == 4
    expected = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row["doc_id"], row["size"]) for row in rows) == expected
    assert len({row["shard"] for row in rows if row["size"] == 16}) == 1
    assert rows_of(assign_shards(no_docs, 4)) == []


def test_shards_are_written_with_all_columns(spark, odd_docs, tmp_path):
    write_shards(odd_docs, f"{tmp_path}/shards", 3)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert (
        sorted(stored_df.columns) == sorted(odd_docs.columns)
        and len(list(tmp_path.glob("shards/shard=*"))) == 3
    )
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(stored_df).items()
    } == EDGE_CASE_TEXTS


def test_query_is_optimal_and_colocates_duplicates(spark, sample_dir):
    actual = collect_by_doc_id(queries.balanced_shards(spark, sample_dir))
    groups = run_corpus_query(
        sample_dir,
        "SELECT text, list(doc_id) AS ids FROM documents GROUP BY 1 ORDER BY min(doc_id)",
    )
    shards_by_group = [
        {actual[doc_id]["shard"] for doc_id in group["ids"]} for group in groups
    ]
    assert [
        shard for group_shards in shards_by_group for shard in group_shards
    ] == sorted(map(min, shards_by_group))
    sizes = [(len(group["text"].encode()) + 16) * len(group["ids"]) for group in groups]
    loads = shard_sizes(list(actual.values()))
    assert (len(loads), max(loads)) == (40, optimal_max_shard_size(sizes, 40))
    assert all(
        actual[group["ids"][0]]["text_crc32"] == zlib.crc32(group["text"].encode())
        for group in groups
    )
    assert {(row["law"], row["grown_shard"]) for row in actual.values()} == {
        ("bytes", None)
    }
