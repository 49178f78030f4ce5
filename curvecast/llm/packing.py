"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Bin packing is global rather than per partition. Spark computes a histogram of piece lengths, whose size is bounded by
the sequence length, and the packing plan is built from it (see :mod:`curvecast.llm.bin_plans`). Spark then assigns
row numbers ordered by length and uses them to look up each piece's placement in the plan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.bin_plans import PlacementRun, plan_bins
from curvecast.llm.frames import iter_text_chunks, texts_by_id
from curvecast.llm.tokenizing import make_document_encoder
from curvecast.llm.words import lengths_to_offsets, concat_ranges, to_blobs
from curvecast.operators.skew import with_row_number
from curvecast.session import checkpoint

SEQUENCE_TOKENS = 4096


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields only the EOS token, and empty input yields empty output. Rows with a null id are
    dropped, and rows are deduplicated by id, keeping the maximum text. Extra columns are ignored, regardless of their
    names.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encode = make_document_encoder(docs.sparkSession, tokenizer_file, eos_token_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids, token_counts = encode(chunk["text"])
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.arange(len(chunk)).repeat(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            piece_columns = {
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    **piece_columns,
                    "ids": to_blobs(ids, lengths),
                }
            )

    return texts_by_id(docs).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _locate_piece(runs: list[PlacementRun], piece_index: Column) -> Column:
    """Return the ``sequence_id`` and ``offset`` for a zero-based ``piece_index`` in the order given by ``runs``."""
    size, first_bin, offset, per_bin, item_counts = (
        np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    )
    run_starts = lengths_to_offsets(item_counts)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_placement(indices: pa.Array) -> pa.Array:
        run = np.searchsorted(run_starts, indices.to_numpy(), side="right") - 1
        bins_before, items_before = np.divmod(
            indices.to_numpy() - run_starts[run], per_bin[run]
        )
        fields = [first_bin[run] + bins_before, offset[run] + items_before * size[run]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_placement(piece_index)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each ``tokenize_into_pieces`` row a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``is_dominant`` marks the sequences fixed by the reduction step; the rest are packed with best fit. Only ``doc_id``,
    ``piece`` and ``length`` are required. Extra columns are carried through the shuffle, so prefer to drop ``ids``.
    Pieces of equal length are ordered by a hash of ``doc_id``, which spreads out adjacent documents and makes the
    result independent of row order. Empty input yields empty output.
    """
    sort_keys = ["length", "draw", "doc_id", "piece"]
    rows = pieces.select(
        "length",
        F.xxhash64("doc_id").alias("draw"),
        "doc_id",
        "piece",
        F.struct("*").alias("row"),
    )
    rows = checkpoint(rows)
    plan = plan_bins(
        dict(rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()),
        capacity,
    )
    placement = _locate_piece(plan.runs, F.col("number") - 1).alias("place")
    with_placement = with_row_number(rows, [], sort_keys, "number").select(
        "row", placement
    )
    return with_placement.select(
        "row.*",
        "place.*",
        (F.col("place.sequence_id") < plan.fixed_bins).alias("is_dominant"),
    )


def build_packed_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize ``docs`` with ``tokenize_into_pieces`` and pack the pieces into unpadded training sequences.

    Each row has ``sequence_id``, ``n_tokens``, ``ids`` as little-endian unsigned 32-bit integers, and the ``pieces``
    that define the attention mask boundaries, each with ``offset``, ``length``, ``doc_id`` and ``piece``.
    """
    pieces = checkpoint(
        tokenize_into_pieces(docs, tokenizer_file, eos_token_id, capacity)
    )
    placements = pack_pieces(pieces.select("doc_id", "piece", "length"), capacity)
    piece_struct = F.struct(
        F.struct("offset", "length", "doc_id", "piece").alias("place"), "ids"
    )
    by_sequence = pieces.join(placements.drop("length"), ["doc_id", "piece"]).groupBy(
        "sequence_id"
    )
    return by_sequence.agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("members"),
    ).select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("members.place").alias("pieces"),
    )
