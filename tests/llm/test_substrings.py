"""Tests that suffix-tree deduplication removes exactly the same words as brute-force n-gram counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curvecast.llm import queries, statements, substrings
from curvecast.llm.frames import split_by_group_size, texts_by_id
from curvecast.llm.substrings import (
    RepeatSettings,
    find_hot_prefixes,
    remove_repeats,
    run_search_rounds,
)
from curvecast.llm.suffix_trees import Subtree, Suffixes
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


def assert_matches_brute_force(result_df, texts: dict, ngram_size: int) -> None:
    words_by_doc = {doc_id: split_on_whitespace(text) for doc_id, text in texts.items()}
    ngram_hashes = {
        i: [
            hash(tuple(doc_words[pos : pos + ngram_size]))
            for pos in range(len(doc_words) - ngram_size + 1)
        ]
        for i, doc_words in words_by_doc.items()
    }
    counts = Counter(
        ngram_hash for hashes in ngram_hashes.values() for ngram_hash in hashes
    )
    actual = collect_by_doc_id(result_df)
    assert actual.keys() == texts.keys()
    for doc_id, words in words_by_doc.items():
        removed = {
            pos + offset
            for pos, ngram_hash in enumerate(ngram_hashes[doc_id])
            if counts[ngram_hash] > 1
            for offset in range(ngram_size)
        }
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split_on_whitespace(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert [span["start"] for span in row["removed"]] == sorted(
            pos for pos in removed if pos - 1 not in removed
        )
        assert [span["end"] for span in row["removed"]] == sorted(
            pos + 1 for pos in removed if pos + 1 not in removed
        )


def make_duplicate_heavy_corpus() -> dict[int, str]:
    """Build a corpus with exact duplicates, near-duplicates, repeated words, and a passage partly quoted by half the texts."""
    rng = random.Random(0)
    passage = split_on_whitespace(generate_text(80, seed=0))
    quotes = [
        f"{generate_text(20, i)} {' '.join(passage[rng.randrange(30) : rng.randrange(50, 81)])}"
        for i in range(1, 200)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(150, seed=500), 2, seed) for seed in range(80)
    ]
    return dict(
        enumerate(
            [
                *quotes,
                *near_duplicates,
                *[generate_text(40, seed=501)] * 100,
                "la " * 35,
                "do " * 36,
                "re mi " * 900,
            ]
        )
    )


def test_suffix_tree_matches_known_example():
    banana = np.array([2, 1, 3, 1, 3, 1], np.uint32)
    tree = Subtree(banana, Suffixes(np.arange(6), np.arange(6), np.full(6, 6)))
    assert (tree.leaves.tolist(), tree.forks.tolist()) == (
        [5, 3, 1, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )
    assert [(depth, leaves.tolist()) for depth, leaves, _ in tree.deep_nodes(2)] == [
        (2, [4, 2]),
        (3, [3, 1]),
    ]


def test_removes_all_35_word_repeats_and_keeps_34_word_repeats(spark):
    long = generate_text(35, seed=1)
    short = generate_text(34, seed=2)
    texts = {1: f"a\n{long}\tb  c", 2: f"d {long}", 3: f"e {short} f", 4: f"{short} g"}
    actual = collect_by_doc_id(remove_repeats(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts | {
        1: "a\nb  c",
        2: "d ",
    }


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(9, 2, 16), RepeatSettings(12, 4, 10**6), RepeatSettings(2, 1)],
)
def test_handles_densely_branching_trees_from_two_word_vocabulary(
    spark, at_scale, settings
):
    rng = random.Random(settings.min_words)
    texts = {
        i: " ".join(rng.choices("ab", k=rng.randrange(2 * settings.min_words + 9)))
        for i in range(70)
    }
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), settings), texts, settings.min_words
    )


@pytest.mark.parametrize("group_size", [16, 2048])
def test_result_is_independent_of_group_size(spark, group_size):
    texts = make_duplicate_heavy_corpus()
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), RepeatSettings(group_size=group_size)),
        texts,
        35,
    )


def test_word_hash_collisions_do_not_cause_false_positives(spark):
    texts = {
        doc_id: f"{generate_text(34, seed=1)} w{doc_id}"
        for doc_id in [21968, 307593, *range(1000)]
    }
    assert {
        row["n_removed"] for row in rows_of(remove_repeats(documents(spark, texts)))
    } == {0}


def test_result_is_exact_with_two_bit_hash_codes(spark, at_scale, monkeypatch):
    monkeypatch.setattr(substrings, "CODE_BITS", 2)
    texts = make_duplicate_heavy_corpus()
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), RepeatSettings(12, 3)), texts, 12
    )


def test_oversized_groups_are_streamed_with_bounded_buffering():
    keys = np.repeat([-(2**62), 1, 2, 2**62, 2**62 + 1, 2**62 + 2], [2, 4, 5, 30, 3, 1])
    for batch_size in (1, 3, 7, 100):
        batches = (
            pa.record_batch({"key": keys[start : start + batch_size]})
            for start in range(0, len(keys), batch_size)
        )
        groups, oversized = zip(*split_by_group_size(batches, "key", 4))
        sizes = [
            size
            for rows in groups
            for size in Counter(rows["key"].to_pylist()).values()
        ]
        assert (
            sizes == [2, 4, 3, 1]
            and sum(map(len, oversized)) == 35
            and max(map(len, oversized)) <= batch_size + 4
        )


@pytest.mark.parametrize("most_prefixes", [0, 50, 10**6])
def test_group_size_is_bounded_for_any_hot_prefix_limit(
    spark, at_scale, monkeypatch, most_prefixes
):
    rng = random.Random(1)
    settings = RepeatSettings(group_size=16)
    original_search = substrings._repeats_in
    texts = make_duplicate_heavy_corpus() | {
        1000 + i: " ".join(rng.choices("abcdefgh", k=300)) for i in range(40)
    }

    def search_with_size_check(groups, settings):
        assert max(Counter(groups["prefix"].to_pylist()).values(), default=0) <= 32
        return original_search(groups, settings)

    monkeypatch.setattr(substrings, "MOST_CROWDED_PREFIXES", most_prefixes)
    monkeypatch.setattr(substrings, "_repeats_in", search_with_size_check)
    docs_df = texts_by_id(documents(spark, texts))
    assert len(find_hot_prefixes(docs_df, settings)[0]) <= most_prefixes
    n_reshuffled = (
        run_search_rounds(docs_df, settings)[0].filter("length(symbols) > 0").count()
    )
    assert (n_reshuffled > 0) == (most_prefixes < 10**6)
    assert_matches_brute_force(remove_repeats(docs_df, settings), texts, 35)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    suffix_doc = {20: LONG_TEXT[-400:]}
    docs_df = odd_docs.unionByName(
        documents(spark, suffix_doc), allowMissingColumns=True
    )
    assert_matches_brute_force(
        remove_repeats(docs_df), EDGE_CASE_TEXTS | suffix_doc, 35
    )
    assert rows_of(remove_repeats(no_docs)) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_query(sample_dir, statements.REPEAT_REMOVAL)
    assert_same_rows(rows_of(queries.repeat_removal(spark, sample_dir)), expected)
