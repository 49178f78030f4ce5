"""Tests that fingerprint-based phrase counts match text-based counts, even with hash collisions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvecast.llm import fingerprints, phrases, queries, statements
from curvecast.llm.fingerprints import (
    COUNT_DTYPE,
    RollingHash,
    filter_frequent_counts,
    from_cells,
    regroup_cells,
    pack_cells,
)
from curvecast.llm.phrases import (
    PhraseSettings,
    cell_spans,
    find_collocations,
    find_frequent_phrases,
    score_phrases,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_query, documents


def reference_ngram_counts(docs: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            spans = (
                (start, end)
                for start in range(len(words))
                for end in range(start, min(start + max_words, len(words)) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start:end])
                for start, end in spans
            )
    return counts


def reference_collocations(docs: list[tuple], settings: PhraseSettings) -> list[tuple]:
    counts = reference_ngram_counts(docs, settings.most_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= settings.least_count
    }
    nested, scored, ranks = set(), [], Counter()
    for (lang, *words), count in candidates.items():
        subphrases = {
            (lang, *words[i:j])
            for i in range(len(words))
            for j in range(i + 2, len(words) + 1)
        } - {(lang, *words)}
        nested |= {
            key
            for key in subphrases
            if 100 * count >= settings.nested_percent * counts[key]
        }
    for lang, *words in candidates.keys() - nested:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                counts[lang,],
                2_000_000 * count // (left + right),
            )
        )
    ranked = []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return [row for row in ranked if row[1] <= settings.top]


def make_multilingual_df(spark, docs: list[tuple]):
    languages, texts = map(list, zip(*docs))
    return documents(spark, dict(enumerate(texts)), languages).withColumnRenamed(
        "source", "lang"
    )


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows_of(df))


def generate_random_docs(n_docs: int) -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "é ",
        "c ",
        "ab ",
        "new York ",
        "ad hoc rule ",
        "￮ ",
        "🙂 ",
        *".,;:!?\n\r",
    ]
    return [
        (
            rng.choice(["en", "de", "", "und", None]),
            "".join(rng.choices(fragments, k=i % 90)),
        )
        for i in range(n_docs)
    ]


def test_rolling_hash_is_position_independent():
    hashes = np.tile(np.array([2**63 + 5, 7, 2**64 - 1], np.uint64), 400)
    window_hashes = RollingHash(hashes).of_runs(np.arange(1197), 4).reshape(-1, 3)
    assert (window_hashes == window_hashes[0]).all() and len(set(window_hashes[0])) == 3


def test_counts_round_trip_through_cells_and_hot_key_buffering_is_bounded():
    counts = np.zeros(900, COUNT_DTYPE)
    counts["fingerprint"], counts["doc_id"], counts["count"] = (
        np.arange(900) * (np.arange(900) % 3 > 0),
        -7,
        1,
    )
    counts["position"], counts["fingerprint"][[1, 400, 800]] = np.arange(900), 2**32 - 1
    counts["doc_id"][[5, 6]] = -(2**63), 2**63 - 1
    counts["home"] = np.arange(900) // 899
    assert (from_cells(pack_cells(counts)) == counts).all()
    frequent_batches = list(
        filter_frequent_counts(iter(np.split(counts, 30)), least=3, held=30)
    )
    assert sorted(np.concatenate(frequent_batches)["position"]) == sorted(
        [*range(0, 900, 3), 1, 400, 800]
    )
    assert max(map(len, frequent_batches)) == 13


@pytest.mark.parametrize(
    "homes, shuffles", [(1, 1), (8192, 1), (8193, 2), (25_000_000, 2), (2**31 - 1, 3)]
)
def test_batch_fan_out_is_bounded_for_any_bucket_count(homes, shuffles):
    spans = cell_spans(homes)
    assert (len(spans), spans[-1]) == (shuffles, 1)
    assert all(
        parent_span <= span * phrases.MOST_CELLS
        for parent_span, span in zip([homes, *spans], spans)
    )


def test_regrouping_merges_small_cells_and_preserves_counts():
    counts = np.zeros(6000, COUNT_DTYPE)
    counts["doc_id"], counts["home"] = np.arange(6000) - 50, 70 + np.arange(6000) % 10
    regrouped = list(
        regroup_cells(
            (pack_cells(batch, 10) for batch in np.split(counts, 600)),
            span=1,
            held=2000,
        )
    )
    assert [cells["number"].to_pylist() for cells in regrouped] == [[200] * 10] * 3
    assert all(
        (from_cells(cells)["home"] == cells["home"].to_numpy().repeat(200)).all()
        for cells in regrouped
    )
    assert (
        np.sort(np.concatenate([*map(from_cells, regrouped)]), order="doc_id") == counts
    ).all()
    assert list(regroup_cells(iter([]), span=1)) == []


@pytest.mark.parametrize(
    "bits, most_cells", [(2, phrases.MOST_CELLS), (32, phrases.MOST_CELLS), (24, 3)]
)
def test_counts_are_exact_with_hash_collisions_and_multistage_shuffles(
    spark, at_scale, monkeypatch, bits, most_cells
):
    monkeypatch.setattr(fingerprints, "FINGERPRINT_BITS", bits)
    monkeypatch.setattr(phrases, "MOST_CELLS", most_cells)
    docs = generate_random_docs(300)
    settings = PhraseSettings(least_count=4, batch_bytes=3000)
    expected = [
        (lang, " ".join(words), count)
        for (lang, *words), count in reference_ngram_counts(docs, 4).items()
        if count >= 4
    ]
    assert collect_sorted_tuples(
        find_frequent_phrases(make_multilingual_df(spark, docs), settings)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "settings", [PhraseSettings(4, 3, 80, 40), PhraseSettings(6, 2, 50, 10**6, 5000)]
)
def test_scores_nesting_and_tie_breaking_match_reference(spark, at_scale, settings):
    docs = generate_random_docs(400)
    assert collect_sorted_tuples(
        find_collocations(make_multilingual_df(spark, docs), settings)
    ) == reference_collocations(docs, settings)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    bigram_count = 2**61 + 1
    left = 2**62 + 3
    right = 2**62 + 5
    counts = {
        "": 2**63 - 1,
        "x": left,
        "y": right,
        "z": left,
        "x y": bigram_count,
        "y z": bigram_count,
        "x y z": bigram_count * 4 // 5,
    }
    counts_df = spark.createDataFrame(
        [("en", *item) for item in counts.items()],
        "lang string, phrase string, count bigint",
    )
    scores = {row["phrase"]: row["score"] for row in rows_of(score_phrases(counts_df))}
    assert scores == {
        "x y": 499_999,
        "y z": 499_999,
        "x y z": 2_000_000 * counts["x y z"] // (left + bigram_count),
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    settings = PhraseSettings(least_count=2)
    expected = reference_collocations(
        [(None, text) for text in EDGE_CASE_TEXTS.values()], settings
    )
    assert (
        expected
        and collect_sorted_tuples(
            find_collocations(odd_docs.withColumn("lang", F.lit(None)), settings)
        )
        == expected
    )
    assert rows_of(find_collocations(no_docs.withColumn("lang", F.lit("en")))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_query(sample_dir, statements.PHRASE_COLLOCATIONS)
    assert expected
    assert_same_rows(rows_of(queries.phrase_collocations(spark, sample_dir)), expected)
