"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from curvecast.llm import minhash, queries, statements
from curvecast.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from curvecast.llm.words import lengths_to_offsets
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_corpus_query,
    documents,
    apply_random_edits,
    generate_text,
    split_on_whitespace,
)


def brute_force_classes(
    texts: dict, shingle_size: int = 5, threshold: float = 0.8
) -> dict[int, dict]:
    words_by_id = {doc_id: split_on_whitespace(text) for doc_id, text in texts.items()}
    shingles = {
        i: {
            tuple(w[pos : pos + shingle_size])
            for pos in range(max(1, len(w) - shingle_size + 1))
        }
        for i, w in words_by_id.items()
        if w
    }
    assignments = {doc_id: {"class_id": doc_id, "n_links": 0} for doc_id in texts}
    for a, b in itertools.combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if (
            intersection_size
            / (len(shingles[a]) + len(shingles[b]) - intersection_size)
            >= threshold
        ):
            merged_ids = {assignments[a]["class_id"], assignments[b]["class_id"]}
            for doc_id, row in assignments.items():
                row["n_links"] += doc_id in (a, b)
                row["class_id"] = (
                    min(merged_ids)
                    if row["class_id"] in merged_ids
                    else row["class_id"]
                )
    return assignments


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = split_on_whitespace(generate_text(60, seed=1))
    texts = {
        7: words[:54],
        5: words[:44],
        6: words[:36],
        4: words[:29],
        3: ["a", "b"],
        2: ["a", "", "b"],
        1: ["a"],
    }
    actual = collect_by_doc_id(
        cluster_near_duplicates(
            documents(
                spark,
                {doc_id: " ".join(doc_words) for doc_id, doc_words in texts.items()},
            )
        )
    )
    expected = {
        7: (5, 1),
        5: (5, 2),
        6: (5, 1),
        4: (4, 0),
        3: (2, 1),
        2: (2, 1),
        1: (1, 0),
    }
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected


@pytest.mark.parametrize(
    "settings",
    [JaccardSettings(slice_texts=16), JaccardSettings(3, 0.6)],
    ids=["tiles", "loose"],
)
def test_many_documents_near_threshold_match_brute_force(spark, at_scale, settings):
    near_duplicates = [
        apply_random_edits(generate_text(120, seed=0), 1 + seed % 4, seed)
        for seed in range(90)
    ]
    shared_prefix_texts = [
        f"{generate_text(60, seed=1)} {generate_text(5 + seed % 20, seed)}"
        for seed in range(100, 140)
    ]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                *near_duplicates[:5] * 8,
                *shared_prefix_texts,
                *(generate_text(50, seed) for seed in range(200, 230)),
            ]
        )
    )
    expected = brute_force_classes(texts, settings.shingle_words, settings.threshold)
    assert (
        collect_by_doc_id(cluster_near_duplicates(documents(spark, texts), settings))
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 0.8, 0.95, 1])
@pytest.mark.parametrize("miss_rate", [1e-2, 5e-7])
def test_lsh_band_count_is_minimal_for_miss_rate(threshold, miss_rate):
    settings = JaccardSettings(threshold=threshold, miss_rate=miss_rate)
    band_miss_rate = 1 - threshold**settings.band_values
    assert (
        band_miss_rate**settings.bands
        <= miss_rate
        < band_miss_rate ** (settings.bands - 1)
    )


@pytest.mark.parametrize(("threshold", "shared"), [(0.5, 60), (0.8, 80)])
def test_miss_rate_at_threshold_matches_configured_rate(threshold, shared):
    settings = JaccardSettings(1, threshold, miss_rate=0.05)
    word_ranges = range(90), range(90 - shared, 180 - shared)
    texts = [
        " ".join(f"{pair}.{i}" for i in word_range)
        for pair in range(2000)
        for word_range in word_ranges
    ]
    signatures = minhash.compute_signatures(
        *minhash.shingles(pa.array(texts), 1), settings.signature_length
    )
    shares_band = (
        (signatures[::2] == signatures[1::2])
        .reshape(2000, settings.bands, -1)
        .all(axis=2)
        .any(axis=1)
    )
    assert 0.02 < 1 - shares_band.mean() < 0.065


def test_signature_match_rate_estimates_jaccard_similarity():
    words = split_on_whitespace(generate_text(1504, seed=2))
    signatures = minhash.compute_signatures(
        *minhash.shingles(pa.array([" ".join(words[:1004]), " ".join(words[500:])]), 5),
        4000,
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(1 / 3, abs=0.03)


def test_posterior_uses_uniform_prior():
    # After 32 matches out of 32, the posterior density is proportional to p**32, where p is the match probability.
    assert minhash.posterior_above_threshold(0.95, 32)[32] == pytest.approx(
        1 - (0.95 + 0.05 / 256) ** 33, abs=0.002
    )
    assert (np.diff(minhash.posterior_above_threshold(0.8, 32)) >= 0).all()


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    rng = np.random.default_rng(0)
    min_matches = minhash.min_matches_per_round(0.8, 1e-9, 288)
    pairs = np.stack([np.zeros(20_000, int), np.arange(1, 20_001)])

    def count_unpruned(similarity: float, rounds: int) -> int:
        signatures = np.vstack(
            [np.zeros(288), rng.random((20_000, 288)) > similarity]
        ).astype(np.uint8)
        return minhash.prune_pairs(pairs, signatures, min_matches[:rounds]).shape[1]

    assert count_unpruned(0.05, rounds=1) < 20 and count_unpruned(0.5, rounds=9) < 20
    assert (
        count_unpruned(0.5, rounds=1) > 19_000
        and count_unpruned(0.8, rounds=9) == 20_000
    )


@pytest.mark.parametrize("count", [3, 190])
def test_intersection_sizes_for_sparse_and_dense_pairs(monkeypatch, count):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 200)
    sets = [
        np.unique(np.random.default_rng(seed).integers(0, 90, 40, dtype=np.uint64))
        for seed in range(20)
    ]
    pairs = list(itertools.combinations(range(20), 2))[:count]
    actual = minhash.intersection_sizes(
        np.transpose(pairs),
        np.concatenate(sets),
        lengths_to_offsets(list(map(len, sets))),
    )
    assert actual.tolist() == [len(set(sets[a]) & set(sets[b])) for a, b in pairs]


def test_edge_case_rows(spark, odd_docs, no_docs):
    extra_texts = {
        20: LONG_TEXT[len(LONG_TEXT) // 10 :],
        21: LONG_TEXT[: len(LONG_TEXT) * 7 // 10],
    }
    docs_df = odd_docs.unionByName(
        documents(spark, extra_texts), allowMissingColumns=True
    )
    assert collect_by_doc_id(cluster_near_duplicates(docs_df)) == brute_force_classes(
        EDGE_CASE_TEXTS | extra_texts
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_by_doc_id(
        deduplicated_df
    ).keys() == {*EDGE_CASE_TEXTS, 21}
    assert rows_of(cluster_near_duplicates(no_docs)) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_query(sample_dir, statements.NEAR_DUPLICATE_CLASSES)
    assert_same_rows(
        rows_of(queries.near_duplicate_classes(spark, sample_dir)), expected
    )
