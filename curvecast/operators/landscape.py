"""Analysis across all curves: peer graphs, clustering and the distribution of pairwise distances."""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.functions.arrays import hash_arrays, times
from curvecast.functions.curves import round_distance, squared_distance
from curvecast.functions.values import finite_or_null
from curvecast.operators.graph import connected_components, shortest_paths
from curvecast.operators.peers import find_nearest_peers, build_search_pool
from curvecast.operators.skew import SkewAwareLookup, with_row_number
from curvecast.session import checkpoint
from curvecast.settings import SHORTLIST

# At this sample size, a percentile's rank error exceeds 0.5 percentage points less than once in a million runs.
SAMPLED_PAIRS = 300_000

_CURVES_PER_TASK = 100_000

# K-means stops when its centroids converge. This limit only guards against oscillation.
_MAX_ITERATIONS = 1000

# Values below 2 to this power can be squared and summed without overflow.
_SAFE_EXPONENT = 490


def mutual_peer_groups(curves: DataFrame, shortlist_size: int = SHORTLIST) -> DataFrame:
    """Group tickers into connected components of the mutual peer graph, each labelled with its minimum ticker."""
    pool = build_search_pool(curves, shortlist_size)
    mutual_edges = checkpoint(
        find_nearest_peers(pool)
        .groupBy(
            F.least("target", "ticker").alias("a"),
            F.greatest("target", "ticker").alias("b"),
        )
        .count()
        .filter("count = 2")
        .drop("count")
    )
    degrees = (
        mutual_edges.select(F.explode(F.array("a", "b")).alias("ticker"))
        .groupBy("ticker")
        .count()
    )
    members = checkpoint(
        pool.join(
            connected_components(mutual_edges).toDF("ticker", "group"), "ticker", "left"
        )
        .join(degrees, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(`group`, ticker) AS `group`",
            "int(coalesce(count, 0)) AS n_links",
        )
    )
    groups = members.groupBy("group").agg(
        F.min("ticker").alias("group_ticker"), F.count("*").alias("group_size")
    )
    labelled = SkewAwareLookup(checkpoint(groups), "group").attach_to(members, "ticker")
    return labelled.select("ticker", "group_ticker", "group_size", "n_links")


def find_reachable_tickers(
    curves: DataFrame, target: str, shortlist_size: int = SHORTLIST
) -> DataFrame:
    """Return all tickers reachable from ``target`` in the undirected peer graph."""
    pool = build_search_pool(curves, shortlist_size)
    edges = find_nearest_peers(pool).selectExpr("target AS a", "ticker AS b")
    return shortest_paths(edges, pool.filter(F.col("ticker") == target))


def _with_centroid_distance(members: DataFrame, scale: float) -> DataFrame:
    """Add the cluster label, cluster size and squared distance to the centroid. Broadcasts one row per cluster."""
    cluster_stats = members.groupBy("cluster").agg(
        F.min("ticker").alias("cluster_ticker"),
        F.count("*").alias("cluster_size"),
        F.min("shape").alias("anchor"),
        times(
            vector_to_array(Summarizer.mean(F.col("features"))), F.lit(1 / scale)
        ).alias("centre"),
    )
    return members.join(F.broadcast(cluster_stats), "cluster").withColumn(
        "distance", squared_distance("ratios", "centre")
    )


def _split_off_outliers(
    members: DataFrame, scale: float, num_outliers: int
) -> DataFrame:
    """Move the ``num_outliers`` distinct curves farthest from their centroids into one new cluster each.

    No existing cluster is left empty.
    """
    outliers = (
        _with_centroid_distance(members, scale)
        .filter(F.col("shape") != F.col("anchor"))
        .groupBy("shape")
        .agg(F.max("distance").alias("outlying"))
        .orderBy(F.desc("outlying"), "shape")
        .limit(num_outliers)
    )
    cluster_id = F.when(F.col("outlying").isNull(), F.col("cluster")).otherwise(
        F.col("shape")
    )
    return members.join(F.broadcast(checkpoint(outliers)), "shape", "left").withColumn(
        "cluster", cluster_id
    )


def cluster_curves(
    curves: DataFrame, num_clusters: int = 12, seed: int = 1
) -> DataFrame:
    """Cluster tickers with k-means into exactly ``num_clusters`` groups, or one per distinct curve if fewer exist."""
    points = checkpoint(curves.select("ticker", "ratios"))
    num_curves, max_abs = points.agg(
        F.count("*"), F.max(F.greatest(F.array_max("ratios"), -F.array_min("ratios")))
    ).first()
    # Scaling all values by the same power of two loses no precision and does not affect the clustering.
    scale = 2.0 ** min(
        0, _SAFE_EXPONENT - math.frexp(min(max_abs or 0, sys.float_info.max))[1]
    )
    # K-means initialization samples by partition and row position, so make both depend only on the data.
    points = points.repartition(
        max(8, num_curves // _CURVES_PER_TASK), "ticker"
    ).sortWithinPartitions("ticker")
    # Clamp ratios that have already overflowed to just beyond the range of the scaled finite values.
    scaled = F.transform(
        "ratios",
        lambda x: F.coalesce(
            finite_or_null(x) * scale, F.signum(x) * 2.0**_SAFE_EXPONENT
        ),
    )
    members = points.withColumns(
        {"features": array_to_vector(scaled), "shape": hash_arrays("ratios")}
    )
    if num_curves <= num_clusters:
        members = members.withColumn("cluster", F.col("shape"))
    else:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3 * scale
        ).fit(members)
        members = model.transform(members).withColumn(
            "cluster", F.col("prediction").cast("string")
        )
        if num_missing := num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        ):
            members = _split_off_outliers(members, scale, num_missing)
    return _with_centroid_distance(members, scale).select(
        "ticker", "cluster_ticker", "cluster_size", "distance"
    )


def sample_pairwise_distances(
    curves: DataFrame, pairs: int = SAMPLED_PAIRS
) -> DataFrame:
    """Sample ticker pairs (``a``, ``b``) from the stored curves and compute their squared distance ``ssd``.

    Returns at least ``pairs`` pairs, or all of them if fewer exist. Tickers are arranged in a ring in hash order,
    and each is paired with one or more successors. Every ticker appears equally often regardless of the ticker
    count, which gives lower variance than independent sampling. The sample is deterministic across runs.
    """
    num_curves = curves.count()
    ring = checkpoint(
        with_row_number(
            curves.withColumn("draw", F.xxhash64("ticker")),
            [],
            ["draw", "ticker"],
            "seat",
        )
    )
    num_neighbours = max(1, min(num_curves // 2, math.ceil(pairs / max(num_curves, 1))))
    position = F.col("own_seat")
    offset = F.col("step")
    sampled = (
        ring.selectExpr("ticker AS a", "ratios AS own_ratios", "seat - 1 AS own_seat")
        .repartition(
            max(
                curves.sparkSession.sparkContext.defaultParallelism,
                num_curves // _CURVES_PER_TASK,
            ),
            "own_seat",
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(num_neighbours))))
        # Tickers exactly half a ring apart would otherwise produce duplicate pairs.
        .filter(
            (2 * offset < num_curves)
            | ((2 * offset == num_curves) & (position < offset))
        )
        .withColumn("seat", (position + offset) % max(num_curves, 1) + 1)
    )
    paired = SkewAwareLookup(ring, "seat").attach_to(sampled, "own_seat")
    return paired.select(
        "a",
        F.col("ticker").alias("b"),
        squared_distance("own_ratios", "ratios").alias("ssd"),
    )


def distance_quantiles(
    curves: DataFrame,
    percentiles: Sequence[int] = (1, 5, 10, 25, 50, 75, 90, 95, 99),
    pairs: int = SAMPLED_PAIRS,
) -> DataFrame:
    """Estimate pairwise distance percentiles from at least ``pairs`` ticker pairs, or all pairs if fewer exist."""
    curves = checkpoint(curves.select("ticker", "ratios"))
    distances = checkpoint(sample_pairwise_distances(curves, pairs))
    num_curves = curves.count()
    sample_size = distances.count()
    ranks = {
        percentile: -(-percentile * sample_size // 100) for percentile in percentiles
    }
    rank_map = F.create_map(*(F.lit(entry) for item in ranks.items() for entry in item))
    return (
        with_row_number(distances, [], ["ssd", "a", "b"], "place")
        .filter(F.col("place").isin(*ranks.values()))
        .withColumn(
            "pct",
            F.explode(
                F.filter(
                    F.map_keys(rank_map), lambda pct: rank_map[pct] == F.col("place")
                )
            ),
        )
        .select(
            "pct",
            F.lit(min(num_curves * (num_curves - 1) // 2, 2**63 - 1))
            .cast("bigint")
            .alias("n_pairs"),
            round_distance("ssd").alias("ssd"),
        )
    )
