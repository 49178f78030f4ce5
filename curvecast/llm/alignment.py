"""Align the output of two tokenizers, A and B, on the same texts for cross-tokenizer distillation.

An A token and a B token that end at the same byte offset form a *link*. Each link ends a *group*: the shortest token
spans on both sides that cover the same bytes. Links are found with a two-pointer merge of the token end offsets. The
merge is vectorized across a batch, so each step takes a few NumPy calls regardless of the number of documents.
"""

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.kernels.batches import to_list_array
from curvecast.llm.byte_tokenizers import ByteTokenizer, load_tokenizer, mask_id_runs
from curvecast.llm.frames import cache_per_worker, iter_text_chunks, texts_by_id
from curvecast.llm.words import lengths_to_offsets, from_blobs, slice_by_weight

LANE_TOKENS = 128

_IDS_PER_DIGEST_CHUNK = 2**18
_LIST_COLUMNS = [
    "a_ids",
    "b_ids",
    "a_cuts",
    "b_cuts",
    "linked_a",
    "linked_b",
    "linked_times",
]


def init_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> np.ndarray:
    """Build the initial merge state: the A pointer, B pointer and A stop index of each lane.

    Each document starts as one lane. To keep long documents from becoming stragglers, lanes are split further after
    every ``LANE_TOKENS``-th A token, provided a B token ends at the same offset.
    """
    candidates = np.arange(LANE_TOKENS, len(a_ends), LANE_TOKENS)
    is_shared_end = (
        b_ends[np.searchsorted(b_ends, a_ends[candidates - 1])]
        == a_ends[candidates - 1]
    )
    lane_offsets = np.union1d(a_offsets, candidates[is_shared_end])
    start_bytes = np.append(0, a_ends)[lane_offsets[:-1]]
    return np.stack(
        [
            lane_offsets[:-1],
            np.searchsorted(b_ends, start_bytes, side="right"),
            lane_offsets[1:],
        ]
    )


def match_token_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that share an end offset, in ascending order.

    ``state`` comes from ``init_lanes``. At each step, every lane advances past the token that ends first, or links
    both tokens if they end at the same offset.
    """
    a_to_b = np.full(len(a_ends), -1)
    while state.size:
        a, b, stop = state
        end_diff = a_ends.take(a) - b_ends.take(b)
        a_to_b[a] = np.where(end_diff == 0, b, -1)
        a += end_diff <= 0
        b += end_diff >= 0
        if (a == stop).any():
            state = state.compress(a < stop, axis=1)
    matched_a = np.flatnonzero(a_to_b >= 0)
    return matched_a, a_to_b[matched_a]


def align_texts(
    texts: pa.Array, a: ByteTokenizer, b: ByteTokenizer
) -> dict[str, pa.Array]:
    """Compute the array columns of ``align_tokens`` for a batch of non-null texts."""
    encoded = a.encode(texts), b.encode(texts)
    has_both = (encoded[0][1] > 0) & (encoded[1][1] > 0)
    (a_ids, a_counts), (b_ids, b_counts) = (
        mask_id_runs(*encoding, has_both) for encoding in encoded
    )
    a_ends = a.lengths.take(a_ids).cumsum()
    b_ends = b.lengths.take(b_ids).cumsum()
    a_offsets = lengths_to_offsets(a_counts)
    b_offsets = lengths_to_offsets(b_counts)

    a_last, b_last = match_token_ends(
        a_ends, b_ends, init_lanes(a_ends, b_ends, a_offsets)
    )
    n_groups = np.diff(np.searchsorted(a_last, a_offsets))
    doc_idx = np.arange(len(texts)).repeat(n_groups)
    shape = len(texts), len(a.lengths), len(b.lengths)
    pairs, pair_counts = np.unique(
        np.ravel_multi_index((doc_idx, a_ids[a_last], b_ids[b_last]), shape),
        return_counts=True,
    )
    pair_doc_idx, linked_a, linked_b = np.unravel_index(pairs, shape)

    values = [
        a_ids,
        b_ids,
        a_last + 1 - a_offsets[doc_idx],
        b_last + 1 - b_offsets[doc_idx],
        linked_a,
        linked_b,
        pair_counts,
    ]
    lengths = [
        a_counts,
        b_counts,
        n_groups,
        n_groups,
        *[np.bincount(pair_doc_idx, minlength=len(texts))] * 3,
    ]
    return {
        name: to_list_array(arr.astype(np.int32), counts)
        for name, arr, counts in zip(_LIST_COLUMNS, values, lengths)
    }


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Encode each full text, prefixed with a space, with two tokenizers and align the tokens into groups.

    Each file holds a byte-level ``tokenizers`` tokenizer or a SentencePiece model, and is only needed on the driver.
    Returns ``doc_id``, ``a_ids``, ``b_ids``, and each group's exclusive end index in ``a_cuts`` and ``b_cuts``.
    ``linked_times[i]`` is the number of links between ids ``linked_a[i]`` and ``linked_b[i]`` in the document.

    All arrays are empty if the text is null or empty, or if it does not round-trip byte for byte through both
    tokenizers. Special tokens are treated as plain text. Empty input produces empty output. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Extra columns are ignored regardless of
    their names.
    """
    get_a, get_b = (
        cache_per_worker(docs.sparkSession, load_tokenizer, Path(file).read_bytes())
        for file in (a_file, b_file)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **align_texts(chunk["text"], get_a(), get_b()),
                }
            )

    return texts_by_id(docs).mapInArrow(
        align_batches,
        ", ".join(["doc_id bigint", *(f"{n} array<int>" for n in _LIST_COLUMNS)]),
    )


def _explode_links(aligned: DataFrame) -> DataFrame:
    pairs = F.inline(F.arrays_zip("linked_a", "linked_b", "linked_times")).alias(
        "a_id", "b_id", "times"
    )
    return aligned.select("doc_id", pairs)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``count`` and ``is_best`` for each ``(a_id, b_id)`` pair linked by ``align_tokens``.

    ``is_best`` flags the most frequently linked A id for each B id, including ties. One token of a linked pair is
    always a suffix of the other, so the output has at most about one row per byte of the two vocabularies,
    regardless of corpus size.
    """
    counts = (
        _explode_links(aligned)
        .groupBy("a_id", "b_id")
        .agg(F.sum("times").alias("count"))
    )
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def compute_link_support(aligned: DataFrame) -> DataFrame:
    """Measure how common each document's links are across the corpus. Documents without links are omitted.

    Returns ``doc_id``, ``n_links``, ``n_best`` (links that ``count_links`` flags as best) and ``count_sum`` (the sum
    of all its links' corpus counts). ``aligned`` is read twice, so it should be persisted.
    """
    links_with_counts = _explode_links(aligned).join(
        F.broadcast(count_links(aligned)), ["a_id", "b_id"]
    )
    return links_with_counts.groupBy("doc_id").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.col("times") * F.col("is_best").cast("int")).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )


def _hash_alignment_groups(
    a_ids: pa.Array, b_ids: pa.Array, a_cuts: pa.Array, b_cuts: pa.Array
) -> list[str]:
    (a_offsets, b_offsets), n_groups = (
        lengths_to_offsets(ids.value_lengths()) for ids in (a_ids, b_ids)
    ), a_cuts.value_lengths()
    a_ends = a_cuts.flatten().to_numpy() + a_offsets[:-1].repeat(n_groups)
    b_ends = b_cuts.flatten().to_numpy() + b_offsets[:-1].repeat(n_groups)
    span_lengths = np.diff(np.column_stack([a_ends, b_ends]), axis=0, prepend=0).ravel()
    is_a = np.tile([True, False], len(a_ends)).repeat(span_lengths)
    ids = np.empty(len(is_a), np.int64)
    ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = (
        a_ids.flatten().to_numpy(),
        b_ids.flatten().to_numpy(),
    )

    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", ","
    )
    text, id_offsets = from_blobs(id_strings.take(ids), np.uint8)
    text = text.copy()
    text[id_offsets[span_lengths.cumsum()] - 1] = np.tile(
        np.frombuffer(b"|;", np.uint8), len(a_ends)
    )
    offsets = id_offsets[a_offsets + b_offsets].tolist()
    return [
        hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
        for start, end in zip(offsets, offsets[1:])
    ]


def groups_digest() -> Column:
    """Return a checksum column for comparing alignments.

    The value is the SHA-256 of the row's groups serialized as ``a1,a2|b1;a3|b2,b3``, or '' if it has no groups.
    """

    @F.arrow_udf("string")
    def digests(
        a_ids: pa.Array, b_ids: pa.Array, a_cuts: pa.Array, b_cuts: pa.Array
    ) -> pa.Array:
        chunks = slice_by_weight(
            a_ids.value_lengths().to_numpy() + 1, _IDS_PER_DIGEST_CHUNK
        )
        chunk_digests = (
            _hash_alignment_groups(a_ids[rows], b_ids[rows], a_cuts[rows], b_cuts[rows])
            for rows in chunks
        )
        return pa.array(
            [digest for chunk in chunk_digests for digest in chunk], pa.string()
        )

    return digests(*_LIST_COLUMNS[:4])
