"""Verify that skew-aware operators match the standard operators while distributing hot keys across partitions."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curvecast.operators.graph import connected_components, shortest_paths
from curvecast.operators.quality import audit_files
from curvecast.operators.skew import (
    SkewAwareLookup,
    apply_to_tiles,
    with_row_number,
    with_lag,
    with_prefix_sum,
)
from curvecast.sources.tables import table
from tests.compare import assert_same_rows, column_values, grouped, rows_of


@pytest.fixture
def skewed(spark, configured):
    """Return a DataFrame where half the rows share one key, with AQE coalescing and auto-broadcast disabled."""
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key_expr = "if(id % 2 = 0, 'hot', string(id % 101)) AS key"
    return spark.range(4000).selectExpr(key_expr, "id", "nullif(id % 7, 0) AS v")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        column_values(rows_of(df.withColumn("task", F.spark_partition_id())), "task")
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_with_row_number_matches_window_row_number(skewed):
    actual = with_row_number(skewed, ["key"], ["id"], "n")
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(rows_of(actual), rows_of(expected))
    assert largest_task_share(actual) < 0.3


def test_with_lag_matches_window_lag(skewed):
    actual = with_lag(skewed, ["key"], ["id"], ["v"])
    expected = skewed.withColumn(
        "previous", F.lag(F.struct("v")).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(rows_of(actual), rows_of(expected))
    assert largest_task_share(actual) < 0.3


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_prefix_sum_matches_exclusive_running_sum(skewed, keys):
    actual = with_prefix_sum(skewed, keys, ["id"], "v", "total")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "total", F.coalesce(F.sum("v").over(preceding_window), F.lit(0))
    )
    assert_same_rows(rows_of(actual), rows_of(expected))
    assert largest_task_share(actual) < 0.3


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_salts_hot_key_when_too_large_to_broadcast(spark, skewed, hot_key):
    df = skewed.replace("hot", hot_key, "key")
    lookup = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("7", "c"), ("none", "d")],
        "key string, name string",
    )
    actual = SkewAwareLookup(
        lookup, "key", broadcast_bytes=10, rows_per_lane=50
    ).attach_to(df, "id")
    assert_same_rows(rows_of(actual), rows_of(df.join(lookup, "key", "left")))
    assert largest_task_share(actual) < 0.3


def test_tiles_are_bounded_and_cover_each_same_key_pair_once(skewed):
    def summarize_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = [side["id"].to_numpy() for side in (left, right)]
        return pa.table(
            {
                "largest": [max(map(len, ids))],
                "products": [int(ids[0].sum() * ids[1].sum())],
            }
        )

    schema = "largest bigint, products bigint"
    right_df = skewed.filter("key <> '7'")
    tiles = rows_of(
        apply_to_tiles(
            skewed, right_df, ["key"], ("id", "id"), summarize_tile, schema, (400, 300)
        )
    )
    totals = [
        column_values(rows, "id").sum()
        for key, rows in grouped(rows_of(skewed), "key").items()
        if key != "7"
    ]
    assert column_values(tiles, "products").sum() == sum(
        total * total for total in totals
    )
    assert column_values(tiles, "largest").max() < 500


def test_audit_results_are_independent_of_chunk_size(spark, run, quirky_dir):
    audit = audit_files(table(spark, quirky_dir, "price_lines"), lines_per_chunk=2)
    assert_same_rows(rows_of(audit), run("price_file_audit", quirky_dir))


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    chain = random.Random(0).sample([f"C{i}" for i in range(600)], 600)
    spokes = [f"S{i}" for i in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("HUB", spoke) for spoke in spokes),
        ("X", "Y"),
        ("Y", "X"),
    ]
    actual = rows_of(
        connected_components(
            spark.createDataFrame(edges, "a string, b string").checkpoint(), 60
        )
    )
    components = [
        sorted(column_values(rows, "node"))
        for rows in grouped(actual, "group").values()
    ]
    assert sorted(components) == sorted(
        [sorted(chain), sorted(["HUB", *spokes]), ["X", "Y"]]
    )


# The keys in ``limits`` must match the graph constant names, now BROADCAST_TICKERS and _RINGS_PER_UNION.
@pytest.mark.parametrize(
    "limits",
    [{}, {"BROADCAST_TICKERS": 1, "_RINGS_PER_UNION": 3}],
    ids=["narrow", "wide"],
)
def test_shortest_paths_breaks_ties_by_smallest_predecessor(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"curvecast.operators.graph.{name}", value)
    edges = spark.createDataFrame(["SB", "AS", "BC", "CA", "AB", "CD", "XY"], "string")
    edges = edges.selectExpr("left(value, 1) AS a", "right(value, 1) AS b")
    actual = rows_of(shortest_paths(edges, spark.sql("SELECT 'S' AS ticker")))
    expected = [
        ("A", 1, "S"),
        ("B", 1, "S"),
        ("C", 2, "A"),
        ("D", 3, "C"),
        ("S", 0, None),
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected
