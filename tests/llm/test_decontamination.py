"""Test pigeonhole filtering and bit-parallel edit distance against a full dynamic programming (DP) reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvecast.llm import key_filter, queries
from curvecast.llm.decontamination import (
    MatchSettings,
    find_benchmark_matches,
    flag_contamination,
    drop_contaminated,
    find_candidate_spans,
)
from curvecast.llm.pigeonholes import (
    SET_WORDS,
    split_into_segments,
    find_candidate_matches,
    least_edits,
    split_normalized_words,
)
from tests.compare import grouped, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_corpus_query,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, items: list):
    return spark.createDataFrame(items, "item_id bigint, text string")


def matches(*args) -> set[tuple]:
    return {
        (row["doc_id"], row["item_id"], row["edits"])
        for row in rows_of(find_benchmark_matches(*args))
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert least_edits(pattern, text) == reference_edit_distance(pattern, text)


def min_distance_near_matches(item: list[str], text: list[str], rate: float) -> int:
    """Return the minimum edit distance over candidate spans that pass the segment and word-set filters."""
    segments = split_into_segments(
        pa.record_batch({"item": [0], "text": [" ".join(item)]}), rate
    )
    hits = find_candidate_matches(
        pa.record_batch({"doc_id": [0], "text": [" ".join(text)]}),
        range(1, 9),
        lambda k: np.arange(len(k)),
    )
    hits_by_key = grouped([hit for batch in hits for hit in batch.to_pylist()], "key")
    spans = {
        (
            max(0, hit["position"] - segment["before"]),
            hit["position"] + segment["after"],
        )
        for batch in segments
        for segment in batch.to_pylist()
        for hit in hits_by_key.get(segment["key"], [])
        if sum(
            ((segment[f"needed{n}"] & ~hit[f"near{n}"]) % 2**64).bit_count()
            for n in range(SET_WORDS)
        )
        <= segment["slack"]
    }
    return min(
        (least_edits(item, text[start:end]) for start, end in spans), default=len(item)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("abcd", min_size=1, max_size=14),
    st.text("abcde", max_size=30),
    st.sampled_from([0, 0.15, 0.3, 0.5]),
)
def test_filters_have_no_false_negatives(item, text, rate):
    distance_cap = int(len(item) * rate + 1e-9) + 1
    assert min(min_distance_near_matches([*item], [*text], rate), distance_cap) == min(
        reference_edit_distance(item, text), distance_cap
    )


@pytest.mark.parametrize("rate", [0.02, 0.15, 0.4])
def test_filters_keep_long_items_at_edit_limit(rate):
    for seed in range(40):
        item = [f"w{i}" for i in range(60 + 5 * seed)]
        text = split_on_whitespace(
            f"before {apply_random_edits(' '.join(item), int(len(item) * rate), seed)} after"
        )
        assert min_distance_near_matches(item, text, rate) == least_edits(item, text)


def test_shared_prefix_alone_produces_no_candidates(spark):
    prefix = "which of the following statements about it is true"
    items = [
        " ".join([prefix, *(f"w{item_id}x{i}" for i in range(40))])
        for item_id in range(500)
    ]
    texts = [
        f"{generate_text(80, seed)} {prefix} {generate_text(80, seed + 1)}"
        for seed in range(20)
    ] + [f"see {items[7]}"]
    items_df = benchmark(spark, list(enumerate(items))).withColumnRenamed(
        "item_id", "item"
    )
    candidates = rows_of(
        find_candidate_spans(
            documents(spark, dict(enumerate(texts))), items_df, MatchSettings()
        ).distinct()
    )
    assert [(row["doc_id"], row["item"]) for row in candidates] == [(20, 7)]


def test_finds_items_of_any_length_in_two_scans_with_saturated_bloom_filter(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(key_filter, "MOST_WORDS", 4)
    items = [
        (size, " ".join(f"w{size}x{i}" for i in range(size)))
        for size in [*range(1, 300), 20_000]
    ]
    texts = {
        size: f"{generate_text(30, size)} {item} {generate_text(9, 0)}"
        for size, item in items
        if size in (1, 2, 7, 8, 9, 20_000)
    }
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, texts | {0: generate_text(50, 0)})
    actual = rows_of(
        find_benchmark_matches(
            docs_df.mapInArrow(count_rows, docs_df.schema), benchmark(spark, items)
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == [
        (size, size, 0, size) for size in texts
    ]
    assert rows_read.value == 2 * 7


@pytest.mark.parametrize(
    "text", ["Été, d'or\n3×4÷2", "ÉTÉ d’or — 3 «4»\u00a02", "été;D-OR(3)4_2"]
)
def test_normalization_ignores_case_and_punctuation(text):
    assert (
        split_normalized_words(pa.array([text])).spelled(slice(None))
        == "été d or 3 4 2".encode().split()
    )


def test_edit_limit_is_exact_with_only_one_intact_segment(spark):
    item = [f"w{i}" for i in range(20)]

    def replace_words(*positions: int) -> str:
        return " ".join("no" if i in positions else word for i, word in enumerate(item))

    texts = {
        1: f"a {replace_words()} b",
        2: replace_words(2, 7, 12),
        3: replace_words(7, 12, 17).upper(),
        4: replace_words(1, 2, 3, 4),
    }
    texts |= {
        5: " ".join(item[:10]),
        6: " ".join(item[10:]),
        7: " ".join(item[3:]),
        8: "Yes!",
        9: "yes and no",
    }
    texts |= {10: "据说天上有很多很多的小星星在闪"}
    items = [(1, replace_words()), (2, "yes"), (3, "天上有很多很多的星星")]
    actual = matches(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
        benchmark(spark, items),
    )
    assert actual == {
        (1, 1, 0),
        (2, 1, 3),
        (3, 1, 3),
        (7, 1, 3),
        (8, 2, 0),
        (9, 2, 0),
        (10, 3, 1),
    }


@pytest.mark.parametrize("settings", [MatchSettings(0.3), MatchSettings(0.1)])
def test_small_vocabulary_results_match_dp_reference(spark, at_scale, settings):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randrange(4, 25))))
        for item_id in range(15)
    ]
    texts = {
        i: f"{apply_random_edits(rng.choice(items)[1], i % 4, i)} {' '.join(rng.choices('abcd', k=i))}"
        for i in range(50)
    }
    distances = {
        (i, n): reference_edit_distance(
            split_on_whitespace(item), split_on_whitespace(texts[i])
        )
        for i in texts
        for n, item in items
    }
    max_edits = {
        item_id: int(len(split_on_whitespace(item)) * settings.edit_rate + 1e-9)
        for item_id, item in items
    }
    expected = {
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= max_edits[pair[1]]
    }
    assert (
        matches(documents(spark, texts), benchmark(spark, items), settings) == expected
    )


def test_span_extraction_and_verification_use_one_python_operator(spark, capsys):
    matches_df = find_benchmark_matches(
        documents(spark, {1: generate_text(40, 1)}),
        benchmark(spark, [(7, generate_text(40, 1))]),
    )
    matches_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    assert [
        (row["doc_id"], row["item_id"], row["edits"]) for row in rows_of(matches_df)
    ] == [(1, 7, 0)]


def test_edge_case_rows(spark, odd_docs, no_docs):
    suffix = " ".join(split_on_whitespace(LONG_TEXT[-900:])[-100:])
    rows = [
        (1, None),
        (2, "?"),
        (4, suffix),
        (4, suffix),
        (3, suffix),
        (None, generate_text(60, 4)),
    ]
    items_df = with_conflicting_columns(benchmark(spark, rows))
    actual = {
        doc_id: tuple(row.values())
        for doc_id, row in collect_by_doc_id(
            flag_contamination(odd_docs, items_df)
        ).items()
    }
    uncontaminated = dict.fromkeys(EDGE_CASE_TEXTS, (False, 0, None, None, None))
    assert actual == uncontaminated | {
        6: (True, 2, 3, 0, 100),
        9: (True, 1, None, 0, 60),
    }
    decontaminated_df = drop_contaminated(odd_docs, items_df)
    assert decontaminated_df.columns == odd_docs.columns
    assert sorted(row["doc_id"] for row in rows_of(decontaminated_df)) == sorted(
        [*EDGE_CASE_TEXTS.keys() - {6, 9}, 8]
    )
    assert (
        matches(odd_docs, items_df.limit(0)) == set()
        and rows_of(flag_contamination(no_docs, items_df)) == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    partial_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text[:30])) "
    partial_match_sql += "OR contains(lower(d.text), lower(b.text[-30:]))"
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_doc_id(
            queries.benchmark_leaks(spark, sample_dir)
        ).items()
        if row["contaminated"]
    }
    exact_ids, partial_ids = (
        {row["doc_id"] for row in run_corpus_query(sample_dir, query)}
        for query in (exact_match_sql, partial_match_sql)
    )
    assert set() < exact_ids <= flagged_ids <= partial_ids
