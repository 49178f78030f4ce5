"""Tests that dominance reduction preserves optimality, bulk best fit matches the reference, and each token is packed once."""

import functools
import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curvecast.llm import queries
from curvecast.llm.bin_plans import (
    best_fit_decreasing,
    find_dominant_bin,
    plan_bins,
    reduce_by_dominance,
)
from curvecast.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    tokenize_into_pieces,
)
from tests.compare import column_values, grouped, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_query, documents, generate_text


@functools.cache
def fewest_bins(sizes: tuple[int, ...], capacity: int) -> int:
    """Return the optimal bin count by enumerating every possible bin containing the first item."""
    if not sizes:
        return 0
    masks = itertools.product([False, True], repeat=len(sizes) - 1)
    remainders = {tuple(itertools.compress(sizes[1:], mask)) for mask in masks}
    return 1 + min(
        fewest_bins(remainder, capacity)
        for remainder in remainders
        if sum(sizes) - sum(remainder) <= capacity
    )


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in loads if load + size <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def validated_sequence_lengths(rows: list[dict], capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within capacity."""
    sequences = grouped(rows, "sequence_id", "offset")
    end_offsets = [
        column_values(sequences[seq_id], "length").cumsum().tolist()
        for seq_id in range(len(sequences))
    ]
    assert all(
        column_values(sequences[seq_id], "offset").tolist() == [0, *ends[:-1]]
        for seq_id, ends in enumerate(end_offsets)
    )
    assert all(ends[-1] <= capacity for ends in end_offsets)
    return [ends[-1] for ends in end_offsets]


def expected_pieces(
    tokenizer_file: str, texts: dict, capacity: int
) -> dict[tuple, bytes]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    return {
        (doc_id, start // capacity): ids[start : start + capacity].tobytes()
        for doc_id, ids in token_ids_by_doc.items()
        for start in range(0, len(ids), capacity)
    }


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        pytest.param([60, 45, 50], [60], id="nothing fits"),
        pytest.param([60, 40, 1, 1, 1], [60, 40], id="an exact fit"),
        pytest.param([50, 50], [50, 50], id="an equal partner"),
        pytest.param([60, 35, 17, 16], [60, 35], id="no pair is larger"),
        pytest.param([50, 30, 22, 19, 15], [50, 30, 19], id="a triple"),
        pytest.param([50, 30, 24, 22, 19], None, id="a rival pair"),
        pytest.param([50, 30, 10, 10, 10], None, id="three more fit"),
    ],
)
def test_dominant_bin_matches_known_cases(sizes, expected):
    assert find_dominant_bin(np.bincount(sizes, minlength=101), sizes[0]) == expected


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 24), max_size=9))
def test_dominance_reduction_preserves_optimality(sizes):
    size_counts = np.bincount(sizes, minlength=31)
    fixed_bins = list(reduce_by_dominance(size_counts))
    remaining = np.arange(31).repeat(size_counts).tolist()
    assert sorted(
        [
            *remaining,
            *(size for pattern, n_bins in fixed_bins for size in pattern * n_bins),
        ]
    ) == sorted(sizes)
    assert all(sum(pattern) <= 30 for pattern, _ in fixed_bins)
    assert sum(n_bins for _, n_bins in fixed_bins) + fewest_bins(
        tuple(remaining), 30
    ) == fewest_bins(tuple(sorted(sizes)), 30)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_bulk_best_fit_matches_reference(sizes):
    loads = Counter()
    for run in best_fit_decreasing(np.bincount(sizes, minlength=21)):
        for item in range(run.items):
            assert (
                loads[run.first_bin + item // run.per_bin]
                == run.offset + item % run.per_bin * run.size
            )
            loads[run.first_bin + item // run.per_bin] += run.size
    assert sorted(loads.values()) == reference_best_fit(sizes, 20)


def test_plan_stays_compact_for_trillions_of_items():
    counts = {
        size: random.Random(size).randrange(10**13) // size for size in range(1, 4097)
    }
    runs = plan_bins(counts, 4096).runs
    assert len(runs) < 5 * 4096 and sum(run.items for run in runs) == sum(
        counts.values()
    )
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_bins({11: 1}, 10)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, request):
    lengths = [
        37 if doc_id % 3 == 0 else random.Random(doc_id).randrange(1, 101)
        for doc_id in range(900)
    ]
    pieces_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(lengths)],
        "doc_id bigint, length bigint, piece int",
    )
    rows = rows_of(pack_pieces(pieces_df, 100))
    assert len(validated_sequence_lengths(rows, 100)) <= len(
        reference_best_fit(lengths, 100)
    )
    assert set(column_values(rows, "is_dominant")) == {False, True}
    request.getfixturevalue("at_scale")
    assert grouped(
        rows_of(pack_pieces(pieces_df.repartition(5), 100)), "doc_id"
    ) == grouped(rows, "doc_id")


def test_packed_sequences_preserve_document_tokens(spark, tokenizer_file):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(60)} | {
        60: "a " * 63,
        61: "a " * 64,
        62: "a " * 127,
    }
    actual = {}
    for row in rows_of(
        build_packed_sequences(documents(spark, texts), tokenizer_file, 1, 64)
    ):
        assert (
            len(row["ids"])
            == 4 * row["n_tokens"]
            == 4 * column_values(row["pieces"], "length").sum()
            <= 256
        )
        actual |= {
            (p["doc_id"], p["piece"]): row["ids"][4 * p["offset"] :][: 4 * p["length"]]
            for p in row["pieces"]
        }
    assert actual == expected_pieces(tokenizer_file, texts, 64)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer_file):
    rows = rows_of(pack_pieces(tokenize_into_pieces(odd_docs, tokenizer_file, 1)))
    expected = expected_pieces(tokenizer_file, EDGE_CASE_TEXTS, 4096)
    assert sorted(
        ((row["doc_id"], row["piece"]), row["ids"]) for row in rows
    ) == sorted(expected.items())
    assert (
        sum(validated_sequence_lengths(rows, 4096))
        == sum(map(len, expected.values())) // 4
    )
    assert rows_of(build_packed_sequences(no_docs, tokenizer_file, 1)) == []


def test_query_packs_within_one_sequence_of_lower_bound(
    spark, sample_dir, tokenizer_file
):
    texts = {
        row["doc_id"]: row["text"]
        for row in run_corpus_query(sample_dir, "SELECT doc_id, text FROM documents")
    }
    pieces = expected_pieces(tokenizer_file, texts, 4096)
    expected = [
        (*key, key[1] * 4096, len(ids) // 4, zlib.crc32(ids))
        for key, ids in pieces.items()
    ]
    rows = rows_of(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    lengths = validated_sequence_lengths(rows, 4096)
    assert len(lengths) <= -(-sum(lengths) // 4096) + 1
