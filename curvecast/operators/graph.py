"""Connected components and shortest paths on undirected graphs."""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.operators.skew import KeySalter, SkewAwareLookup
from curvecast.session import checkpoint

LINKS_PER_TASK = 500_000
BROADCAST_TICKERS = 200_000

_RINGS_PER_UNION = 64


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node ``0..n_nodes - 1`` with the smallest node in its component, given the edges ``(a, b)``."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_roots(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a partition to the member of its local component with the lowest priority value."""
    chunks = list(chunks)
    if not chunks:
        return
    edges = pd.concat(chunks)
    endpoints = pd.concat(
        [
            edges[[side, f"{side}_priority"]].set_axis(["node", "priority"], axis=1)
            for side in "ab"
        ]
    )
    nodes = endpoints.drop_duplicates().sort_values(
        ["priority", "node"], ignore_index=True
    )
    root = label_components(
        *np.split(pd.Index(nodes["node"]).get_indexer(endpoints["node"]), 2), len(nodes)
    )
    yield nodes.iloc[root].set_axis(["root", "priority"], axis=1).assign(
        node=nodes["node"].to_numpy()
    )


def _contract_graph(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Return one row per node and partition-local ``root``; ``parent`` is the root with the lowest priority value."""
    endpoints = [
        F.struct(
            F.xxhash64(side, F.lit(seed)).alias("priority"), F.col(side).alias("node")
        )
        for side in "ab"
    ]
    oriented = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).selectExpr(
        "high.node AS a",
        "high.priority AS a_priority",
        "low.node AS b",
        "low.priority AS b_priority",
    )
    # Range partitioning co-locates a node's edges but still splits a high-degree node across partitions.
    partitioned = (
        oriented.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else oriented.coalesce(1)
    )
    node_type = edges.schema["a"].dataType.simpleString()
    roots = partitioned.mapInPandas(
        _find_local_roots, f"root {node_type}, priority bigint, node {node_type}"
    )
    candidates = roots.groupBy("node").agg(
        F.sort_array(F.collect_set(F.struct("priority", "root"))).alias("offers")
    )
    parents = candidates.selectExpr(
        "node", "offers[0].root AS parent", "offers.root AS roots"
    )
    return checkpoint(
        parents.select("node", F.explode("roots").alias("root"), "parent")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the materialised edges ``(a, b)`` with its connected component, ``group``.

    Each task finds the components in its partition. Nodes shared between partitions connect these local components
    into a smaller graph, and the process repeats. Random priorities keep the number of contractions logarithmic for
    any graph (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
    """
    levels = []
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    root_is_parent = F.col("root") == F.col("parent")
    while n_edges := edges.count():
        contracted = _contract_graph(
            edges,
            max(min_partitions, math.ceil(n_edges / edges_per_task)),
            seed=len(levels),
        )
        levels.append(contracted.where(root_is_parent).select("node", "parent"))
        edges = (
            contracted.where(~root_is_parent)
            .selectExpr("root AS a", "parent AS b")
            .distinct()
        )
        min_partitions = 1

    def propagate_labels(upper_level: DataFrame, lower_level: DataFrame) -> DataFrame:
        joined = SkewAwareLookup(
            checkpoint(upper_level.toDF("parent", "ancestor")), "parent"
        ).attach_to(lower_level, "node")
        return joined.select("node", F.coalesce("ancestor", "parent"))

    components = (
        functools.reduce(propagate_labels, reversed(levels))
        if levels
        else edges.limit(0)
    )
    return components.toDF("node", "group")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ticker's distance from ``sources`` in ``hops``, and its smallest predecessor as ``via``.

    Runs a breadth-first search over the edges ``(a, b)``. Edges are undirected, so a level can only revisit nodes
    in itself or the previous level, and only those two levels need to be excluded.
    """
    directed_edges = checkpoint(
        edges.selectExpr("stack(2, a, b, b, a) AS (via, ticker)")
    )
    level = checkpoint(
        sources.select(
            "ticker", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
        )
    )
    levels, previous_level = [level], level.limit(0)
    get_salter = functools.cache(lambda: KeySalter(directed_edges, "via"))
    while frontier_size := level.count():
        frontier = level.selectExpr("ticker AS via", "hops + 1 AS hops")
        if frontier_size <= BROADCAST_TICKERS:
            neighbours = directed_edges.join(F.broadcast(frontier), "via")
        else:
            neighbours = (
                get_salter()
                .spread(directed_edges, "ticker", "lane")
                .join(get_salter().repeat(frontier, "lane"), ["via", "lane"])
            )
        visited = level.union(previous_level).select("ticker")
        unvisited = (
            neighbours.unionByName(visited, allowMissingColumns=True)
            .groupBy("ticker")
            .agg(
                F.min("hops").alias("hops"),
                F.min("via").alias("via"),
                F.every(F.isnotnull("via")).alias("is_new"),
            )
            .where("is_new")
            .drop("is_new")
        )
        previous_level = level
        level = checkpoint(unvisited)
        levels.append(level)
        if len(levels) == _RINGS_PER_UNION:
            levels = [
                checkpoint(
                    functools.reduce(DataFrame.union, levels).repartition("ticker")
                )
            ]
    return functools.reduce(DataFrame.union, levels)
