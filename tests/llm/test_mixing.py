"""Tests that the sampling temperature meets its targets and the mixture matches the source weights."""

import itertools
import math
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from curvecast.llm import queries
from curvecast.llm.mixing import (
    MixSettings,
    choose_temperature,
    mix_sources,
    build_mixture,
)
from tests.compare import column_values, grouped, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_query,
    documents,
    split_on_whitespace,
)

SIZES = np.array([10.0, 1000.0, 100_000.0])
COUNTS = np.array([3.0, 2.0, 1.0])
SOURCES = ["big"] * 900 + ["middle"] * 90 + [None] * 10


def compute_sampling_weights(settings: MixSettings) -> np.ndarray:
    temperature = choose_temperature(SIZES, COUNTS, settings)
    return np.repeat(
        SIZES**temperature.exponent / temperature.normaliser, COUNTS.astype(int)
    )


@pytest.fixture
def uneven(spark):
    return documents(
        spark,
        {doc_id: "word " * (5 + doc_id % 11) for doc_id in range(len(SOURCES))},
        SOURCES,
    )


@pytest.mark.parametrize("target", [0.3, 0.9, 1.0])
def test_weights_match_target_entropy(target):
    weights = compute_sampling_weights(MixSettings(target, max_epochs=10**6))
    assert weights.sum() == pytest.approx(1) and -weights @ np.log(
        weights
    ) == pytest.approx(target * math.log(6))


def test_default_closes_three_quarters_of_entropy_gap():
    natural = compute_sampling_weights(MixSettings(0))
    mixed = compute_sampling_weights(MixSettings(max_epochs=10**6))
    assert -mixed @ np.log(mixed) == pytest.approx(
        -natural @ np.log(natural) / 4 + 0.75 * math.log(6)
    )


def test_max_epochs_takes_precedence_over_targets():
    assert compute_sampling_weights(MixSettings(1.0, max_epochs=4))[0] * (
        SIZES @ COUNTS
    ) / 10 == pytest.approx(4)
    assert choose_temperature(SIZES, COUNTS, MixSettings(0.0)).exponent == 1
    capped = choose_temperature(
        SIZES, COUNTS, MixSettings(max_epochs=2, total_tokens=10**9)
    )
    assert (capped.exponent, capped.total_tokens) == pytest.approx(
        (1, 2 * SIZES @ COUNTS)
    )


def test_mixture_meets_token_budgets_and_interleaves_sources_evenly(uneven):
    rows = sorted(
        rows_of(build_mixture(uneven, MixSettings(0.7, 50, 30_000, 4))),
        key=lambda row: row["position"],
    )
    assert column_values(rows, "position").tolist() == list(range(1, len(rows) + 1))
    weights = {row["source"]: row["weight"] for row in rows}
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.7 * math.log(3))
    for source, samples in grouped(rows, "source").items():
        assert (
            abs(column_values(samples, "n_tokens").sum() - 30_000 * weights[source])
            <= 8
        )
        sample_counts = Counter(column_values(samples, "doc_id"))
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, doc_source in enumerate(SOURCES)
                    if doc_source == source
                ]
            )
            <= 1
        )
        prefix_tokens = [
            row["n_tokens"] * (row["source"] == source) for row in rows[:600]
        ]
        assert sum(prefix_tokens) / column_values(
            rows[:600], "n_tokens"
        ).sum() == pytest.approx(weights[source], abs=0.02)
    epochs = grouped([row for row in rows if row["source"] == "middle"], "epoch")
    first_epoch, second_epoch = (
        column_values(epochs[epoch], "doc_id").tolist() for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(900, 990))


def reference_xxhash64(*fields: bytes) -> int:
    """Compute Spark's ``xxhash64`` over byte-encoded values."""
    state = 42
    for field in fields:
        state = xxhash.xxh64_intdigest(field, state)
    return state - (state >> 63 << 64)


def reference_sampling_order(
    sizes: dict[str, dict[int, int]],
    entropy: float,
    total_tokens: int,
    docs_per_block: int,
) -> list[tuple]:
    """Return the ordered (doc_id, epoch) samples for seed 0, grid-searching the exponent and then filling each token budget."""
    source_tokens = np.array([sum(doc_sizes.values()) for doc_sizes in sizes.values()])
    seed = struct.pack("<i", 0)
    shares = source_tokens ** np.linspace(0, 1, 2_000_001)[:, None]
    shares /= shares.sum(axis=1, keepdims=True)
    weights, samples = (
        shares[
            -(shares * np.log(shares)).sum(axis=1) >= entropy * math.log(len(sizes))
        ][-1],
        [],
    )
    for (source, doc_sizes), weight in zip(sizes.items(), weights):
        budget, blocks, consumed = round(weight * total_tokens), {}, 0
        for doc_id in sorted(
            doc_sizes,
            key=lambda doc_id: reference_xxhash64(struct.pack("<q", doc_id), seed),
        ):
            block_id = reference_xxhash64(seed, struct.pack("<q", doc_id)) % math.ceil(
                len(doc_sizes) / docs_per_block
            )
            blocks.setdefault(struct.pack("<q", block_id), []).append(doc_id)
        for epoch in itertools.takewhile(
            lambda _: consumed < budget, itertools.count()
        ):
            for block in sorted(
                blocks,
                key=lambda block: reference_xxhash64(
                    seed, source.encode(), struct.pack("<i", epoch), block
                ),
            ):
                progress = (
                    consumed
                    + min(consumed + sum(map(doc_sizes.get, blocks[block])), budget)
                ) / budget
                for doc_id in blocks[block]:
                    samples += [(progress, source, consumed, doc_id, epoch)] * (
                        consumed + doc_sizes[doc_id] / 2 <= budget
                    )
                    consumed += doc_sizes[doc_id]
    return [sample[3:] for sample in sorted(samples)]


def test_sampling_order_matches_reference(uneven):
    sizes = {
        name
        or "rare": {i: 5 + i % 11 for i, source in enumerate(SOURCES) if source == name}
        for name in set(SOURCES)
    }
    mixture_df = build_mixture(
        uneven.fillna("rare"), MixSettings(0.7, 50, 12_000, 4)
    ).orderBy("position")
    assert [
        (row["doc_id"], row["epoch"]) for row in rows_of(mixture_df)
    ] == reference_sampling_order(sizes, 0.7, 12_000, 4)


def test_sampling_order_depends_on_seed_not_partitioning(uneven, request):
    def collect_order(docs_df, seed: int) -> list[tuple]:
        return sorted(
            (row["position"], row["doc_id"])
            for row in rows_of(build_mixture(docs_df, MixSettings(seed=seed)))
        )

    baseline = collect_order(uneven, 0)
    reseeded = collect_order(uneven, 1)
    request.getfixturevalue("at_scale")
    assert collect_order(uneven.repartition(7), 0) == baseline != reseeded


def test_resamples_rows_using_custom_token_count(uneven):
    mixed_df = mix_sources(uneven, MixSettings(1.0, 100, 600), tokens=F.lit(1))
    assert Counter(row["source"] for row in rows_of(mixed_df)) == {
        "big": 200,
        "middle": 200,
        None: 200,
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = sorted(
        (row["doc_id"], row["n_tokens"]) for row in rows_of(build_mixture(odd_docs))
    )
    assert actual == sorted(
        (doc_id, max(1, len(split_on_whitespace(text))))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    )
    mixed_df = mix_sources(odd_docs)
    assert mixed_df.columns == odd_docs.columns and mixed_df.count() == len(
        EDGE_CASE_TEXTS
    )
    assert rows_of(build_mixture(no_docs)) == []


def test_query_preserves_corpus_token_count(spark, sample_dir):
    lengths = [
        len(split_on_whitespace(row["text"]))
        for row in run_corpus_query(sample_dir, "SELECT text FROM documents")
    ]
    rows = rows_of(queries.temperature_mixture(spark, sample_dir))
    assert (
        abs(column_values(rows, "n_tokens").sum() - sum(lengths))
        <= len(grouped(rows, "source")) * max(lengths) / 2
    )
