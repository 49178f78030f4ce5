"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Exact duplicates are reduced to one representative with a MinHash signature.
2. Texts whose signatures match on an LSH band share a bucket. Oversized buckets are split into slices, and each
   pair of slices forms a tile of bounded size.
3. Within a tile, each pair's signatures are compared in rounds. A pair is pruned as soon as the posterior
   probability of reaching the threshold falls below the tolerance.
4. Shingle sets are computed only for texts with a remaining candidate pair, to verify the exact similarity.

Pairs are never materialised outside a tile. Each tile emits a link count per text and enough edges to preserve
its connected components.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvecast.llm import minhash
from curvecast.llm.frames import (
    hash_text,
    deduplicate_by_id,
    make_text_udf,
    texts_by_id,
    rebatch_by_key,
)
from curvecast.llm.words import (
    lengths_to_offsets,
    from_blobs,
    slice_by_weight,
    concat_ranges,
    to_blobs,
)
from curvecast.operators.graph import connected_components, label_components
from curvecast.operators.skew import SkewAwareLookup, broadcast_if_small
from curvecast.session import checkpoint, checkpoint_and_release

_PAIRS_PER_CHUNK = 2**18
_SHINGLES_PER_SLICE = 2**19
_MAX_TEXTS_PER_SLICE = 4096
_TARGET_SLICES = 8
_DEFAULT_SIGNATURE_LENGTH = 288
_BAND_LENGTHS = range(3, 8)
_BOTH, _LEFT, _RIGHT = 0, 1, 2
_TILE_ASSIGNMENT_SCHEMA = "tile bigint, side int, band int, doc_id bigint"


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    The LSH bands are derived from the threshold: a pair exactly at the threshold shares no band with probability at
    most ``miss_rate``, and more similar pairs are missed far less often. A pair is pruned when its probability of
    reaching the threshold is below ``tolerance``. ``slice_texts`` only affects how work is partitioned: buckets with
    more texts are split into slices.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-9
    miss_rate: float = 5e-7
    slice_texts: int = 256

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.slice_texts) >= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], miss_rate in (0, 1), and counts must be positive"
            )

    def _bands_of(self, band_size: int) -> int:
        """Return the number of bands ``b`` needed for ``(1 - threshold ** band_size) ** b <= miss_rate``."""
        return (
            1
            if self.threshold == 1
            else math.ceil(
                math.log(self.miss_rate) / math.log1p(-(self.threshold**band_size))
            )
        )

    @property
    def band_values(self) -> int:
        """Values per band, as many as the default signature length allows, since longer bands reduce false positives."""
        valid_sizes = (
            size
            for size in _BAND_LENGTHS
            if size * self._bands_of(size) <= _DEFAULT_SIGNATURE_LENGTH
        )
        return max(valid_sizes, default=_BAND_LENGTHS[0])

    @property
    def bands(self) -> int:
        return self._bands_of(self.band_values)

    @property
    def signature_length(self) -> int:
        return self.bands * self.band_values


def _compute_doc_signatures(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute each document's ``digest``, MinHash ``signature`` and number of ``shingles``."""

    def compute_sketches(chunk: pa.Array) -> pa.Array:
        hashes, counts = minhash.shingles(chunk, settings.shingle_words)
        signatures = minhash.compute_signatures(
            hashes, counts, settings.signature_length
        )
        blobs = to_blobs(
            signatures.ravel(), np.full(len(signatures), settings.signature_length)
        )
        return pa.StructArray.from_arrays([counts, blobs], ["shingles", "signature"])

    sketch = make_text_udf(compute_sketches, "shingles bigint, signature binary")(
        F.col("text")
    )
    sketches = texts.select(
        "doc_id", hash_text(F.col("text")).alias("digest"), sketch.alias("sketch")
    )
    return sketches.select("doc_id", "digest", "sketch.*")


def _assign_tiles(representatives: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each text to the tiles for its slice of each LSH bucket, skipping singleton buckets."""
    band_values = F.col("signature").substr(
        F.col("band") * settings.band_values + 1, F.lit(settings.band_values)
    )
    bands = representatives.withColumn(
        "band", F.explode(F.lit(list(range(settings.bands))))
    ).select(
        F.xxhash64("band", band_values).alias("bucket"), "band", "doc_id", "shingles"
    )
    # Each text is replicated once per slice of its bucket, so exceed the target slice count only to bound memory.
    min_slices = F.greatest(
        F.count("*") / _MAX_TEXTS_PER_SLICE, F.sum("shingles") / _SHINGLES_PER_SLICE
    )
    num_slices = F.greatest(
        F.least(F.count("*") / settings.slice_texts, F.lit(_TARGET_SLICES)), min_slices
    )
    large_buckets = (
        bands.groupBy("bucket")
        .agg(F.ceil(num_slices).alias("slices"))
        .filter("slices > 1")
    )
    sliced = (
        SkewAwareLookup(checkpoint_and_release(large_buckets), "bucket")
        .attach_to(bands.drop("shingles"), "doc_id")
        .fillna({"slices": 1})
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
    )
    has_candidates = (F.count("*").over(Window.partitionBy("bucket", "slice")) > 1) | (
        F.col("slices") > 1
    )
    own_slice = F.col("slice")
    other_slice = F.col("other")
    return (
        sliced.withColumn("has_company", has_candidates)
        .filter("has_company")
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))
        )
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_slice, other_slice),
                F.greatest(own_slice, other_slice),
            ).alias("tile"),
            F.when(own_slice == other_slice, _BOTH)
            .when(own_slice < other_slice, _LEFT)
            .otherwise(_RIGHT)
            .alias("side"),
            "band",
            "doc_id",
        )
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, settings: JaccardSettings, min_matches: list[int]
) -> Iterator[np.ndarray]:
    """Yield row index pairs that share a tile and pass pruning. Each pair is emitted only for its first shared band."""
    tile, side, band = (tiles[name].to_numpy() for name in ("tile", "side", "band"))
    rows = np.arange(len(tiles))
    tile_ends = np.searchsorted(tile, tile, side="right")
    left_offsets = lengths_to_offsets(side == _LEFT)
    candidate_starts = np.choose(
        side, [rows + 1, rows + left_offsets[tile_ends] - left_offsets[:-1], tile_ends]
    )
    pair_counts = tile_ends - candidate_starts

    signatures = from_blobs(tiles["signature"], np.uint8)[0].reshape(len(tiles), -1)
    padded = np.zeros((settings.bands, len(tiles), 8), np.uint8)
    padded[:, :, : settings.band_values] = signatures.reshape(
        len(tiles), settings.bands, -1
    ).swapaxes(0, 1)
    earlier_bands = np.where(
        np.arange(settings.bands)[:, None] < band,
        padded.view("<i8")[:, :, 0],
        -1 - rows,
    )

    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_CHUNK):
        a = np.repeat(rows[chunk], pair_counts[chunk])
        b = concat_ranges(candidate_starts[chunk], pair_counts[chunk])
        for keys in earlier_bands[: band[chunk].max()]:
            is_new = keys.take(a) != keys.take(b)
            a, b = a[is_new], b[is_new]
        yield minhash.prune_pairs(np.stack([a, b]), signatures, min_matches)


def _filter_candidate_assignments(
    tiles: pa.RecordBatch, likely: Iterator[np.ndarray]
) -> pa.RecordBatch:
    """Keep the tile assignments that appear in at least one candidate pair."""
    is_candidate = np.zeros(len(tiles), bool)
    for pairs in likely:
        is_candidate[pairs] = True
    return tiles.select(["tile", "side", "band", "doc_id"]).filter(is_candidate)


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, likely: Iterator[np.ndarray], threshold: float
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity.

    For each text matched in this batch, return its number of linked documents and the minimum id in its component.
    """
    values, offsets = from_blobs(tiles["shingle_set"], np.uint64)
    tile = tiles["tile"].to_numpy()
    copies = tiles["copies"].to_numpy()
    sizes = np.diff(offsets)
    ids, row_to_node = np.unique(tiles["doc_id"].to_numpy(), return_inverse=True)
    nodes = np.arange(len(ids))
    roots = nodes
    link_counts = np.zeros(len(ids), np.int64)
    for pairs in filter(np.size, likely):
        pairs_by_tile = np.split(
            pairs, np.flatnonzero(np.diff(tile[pairs[0]])) + 1, axis=1
        )
        overlaps = np.concatenate(
            [
                minhash.intersection_sizes(chunk, values, offsets)
                for chunk in pairs_by_tile
            ]
        )
        pairs = pairs[:, overlaps / (sizes[pairs].sum(axis=0) - overlaps) >= threshold]
        np.add.at(link_counts, row_to_node[pairs].ravel(), copies[pairs[::-1]].ravel())
        roots = label_components(
            *np.hstack([row_to_node[pairs], [nodes, roots]]), len(ids)
        )
    return pa.record_batch({"a": ids, "b": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _map_tiles(
    assignments: DataFrame,
    settings: JaccardSettings,
    process_tiles: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``process_tiles`` to each batch of complete tiles and its candidate pairs."""
    min_matches = minhash.min_matches_per_round(
        settings.threshold, settings.tolerance, settings.signature_length
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield process_tiles(
                tiles, _iter_candidate_pairs(tiles, settings, min_matches)
            )

    return (
        assignments.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def _build_similarity_edges(
    texts: DataFrame, representatives: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Build edges ``(a, b)`` connecting similar representatives, each with a partial count of ``links`` for ``a``."""

    def compute_shingle_sets(chunk: pa.Array) -> pa.Array:
        hashes, counts = minhash.shingles(chunk, settings.shingle_words)
        return pa.array(
            [
                np.unique(part).tobytes()
                for part in np.split(hashes, lengths_to_offsets(counts)[1:-1])
            ],
            pa.binary(),
        )

    def verify(tiles: pa.RecordBatch, likely: Iterator[np.ndarray]) -> pa.RecordBatch:
        return _verify_candidate_pairs(tiles, likely, settings.threshold)

    assignments = _assign_tiles(representatives, settings).join(
        representatives.select("doc_id", "signature"), "doc_id"
    )
    candidates = checkpoint_and_release(
        _map_tiles(
            assignments,
            settings,
            _filter_candidate_assignments,
            _TILE_ASSIGNMENT_SCHEMA,
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(checkpoint(candidates.select("doc_id").distinct())), "doc_id"
    )
    shingle_sets = candidate_texts.select(
        "doc_id",
        make_text_udf(compute_shingle_sets, "binary")(F.col("text")).alias(
            "shingle_set"
        ),
    )
    enriched = candidates.join(shingle_sets, "doc_id").join(
        representatives.select("doc_id", "signature", "copies"), "doc_id"
    )
    return checkpoint_and_release(
        _map_tiles(enriched, settings, verify, "a bigint, b bigint, links bigint")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``original`` with the minimum id in its connected component and its number of ``links``."""
    members = checkpoint(connected_components(edges.select("a", "b").filter("a <> b")))
    class_ids = checkpoint(
        members.groupBy("group").agg(F.min("node").alias("class_id"))
    )
    labelled = (
        SkewAwareLookup(class_ids, "group")
        .attach_to(members, "node")
        .selectExpr("node AS original", "class_id")
    )
    return labelled.join(
        edges.groupBy(F.col("a").alias("original")).agg(F.sum("links").alias("links")),
        "original",
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and return each ``doc_id`` with its ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents with similarity at or above the threshold, including exact duplicates.
    ``class_id`` is the minimum id in the connected component. Texts are split on ASCII whitespace without
    normalisation. Long texts are not truncated, and a text shorter than the shingle width forms a single shingle.

    Null texts and texts without words have no links and form singleton clusters. Empty input gives empty output.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text. Extra columns are
    ignored regardless of their names.
    """
    texts = texts_by_id(docs)
    signatures = checkpoint(_compute_doc_signatures(texts, settings))
    duplicate_groups = signatures.filter("shingles > 0").groupBy(
        "digest", "shingles", "signature"
    )
    representatives = checkpoint_and_release(
        duplicate_groups.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )

    clusters = (
        representatives.selectExpr("digest", "doc_id AS original", "copies")
        .join(
            _find_components(_build_similarity_edges(texts, representatives, settings)),
            "original",
            "left",
        )
        .selectExpr(
            "digest",
            "coalesce(class_id, original) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    labelled = SkewAwareLookup(
        checkpoint(clusters.filter("n_links > 0")), "digest"
    ).attach_to(signatures["doc_id", "digest"], "doc_id")
    return labelled.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns regardless of name."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, settings)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(checkpoint(duplicate_ids)), "doc_id", "left_anti"
    )
