"""Tests that text statistics are exact and rule votes are weighted by estimated accuracy."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvecast.llm import queries
from curvecast.llm.quality_rules import (
    RULES,
    Rule,
    estimate_accuracies,
    apply_quality_rules,
)
from curvecast.llm.text_statistics import measure
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    run_corpus_query,
    documents,
    generate_text,
    split_on_whitespace,
)

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a b a b a ",
    "\n",
    "\r\n",
    " ",
    "é",
    "🙂",
    "#",
    "<",
    "\u00a0",
    "\x0c",
]


def plain_counts(text: str | None) -> list[int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_base_metrics_match_reference(texts):
    actual = measure(pa.array(texts, pa.string())).to_pylist()
    assert [[counts[name] for name in BASE] for counts in actual] == list(
        map(plain_counts, texts)
    )


def test_additional_metrics_match_known_values():
    (counts,) = measure(pa.array(["Él dijo NO!!\n\nsí, sí, 42 veces."])).to_pylist()
    assert list(counts.values())[len(BASE) :] == [2, 1, 1, 17, 2, 5, 6]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(
        0.7, abs=0.02
    ) and model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_noisy_rule_is_outweighed_and_low_quality_docs_are_rejected(spark):
    texts = {doc_id: generate_text(50 + doc_id, doc_id) for doc_id in range(100)}
    low_quality = {
        100 + doc_id: texts[doc_id].replace(" ", ["### ", " | ", "!! "][doc_id % 3])
        for doc_id in range(15)
    }
    actual = collect_by_doc_id(
        apply_quality_rules(
            documents(spark, texts | low_quality),
            [*RULES, Rule("whim", bad="n_words % 2 = 0")],
        )
    )
    assert {doc_id for doc_id, row in actual.items() if row["kept"]} == texts.keys()
    assert (actual[0]["objections"], actual[1]["objections"]) == ("whim", "")
    assert not any(row["base_failed"] for row in actual.values())


def reference_posteriors(votes: list[tuple[int, ...]]) -> list[float]:
    """Compute posteriors by per-document expectation-maximisation, using probabilities rather than odds."""
    prior, accuracies = 0.5, [0.8] * len(votes[0])
    for _ in range(300):
        posteriors = []
        for doc_votes in votes:
            joint_good = prior * math.prod(
                accuracy if vote > 0 else 1 - accuracy
                for vote, accuracy in zip(doc_votes, accuracies)
                if vote
            )
            likelihood_bad = math.prod(
                accuracy if vote < 0 else 1 - accuracy
                for vote, accuracy in zip(doc_votes, accuracies)
                if vote
            )
            posteriors.append(joint_good / (joint_good + (1 - prior) * likelihood_bad))
        correct_probs = [
            [
                p_good if vote > 0 else 1 - p_good
                for vote, p_good in zip(rule_votes, posteriors)
                if vote
            ]
            for rule_votes in zip(*votes)
        ]
        accuracies = [
            max(0.5, (sum(probs) + 8) / (len(probs) + 10)) for probs in correct_probs
        ]
        prior = (sum(posteriors) + 1) / (len(votes) + 2)
    return posteriors


def test_posteriors_and_predictions_match_reference(spark, sample_dir):
    scored = apply_quality_rules(
        queries.read_corpus_table(spark, sample_dir, "documents")
    ).toArrow()
    votes_sql = ", ".join(
        f"CASE WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END"
        for rule in RULES
    )
    expected = reference_posteriors(
        duckdb.from_arrow(scored).project(votes_sql).fetchall()
    )
    assert scored["posterior"].to_pylist() == pytest.approx(expected, abs=1e-6)
    expected_kept = [
        p_good >= 0.5 and not failed
        for p_good, failed in zip(expected, scored["base_failed"].to_pylist())
    ]
    assert scored["kept"].to_pylist() == expected_kept


def test_base_thresholds_at_boundary_values(spark):
    repeated_prefix = "a b c d e x a b c d e "
    texts = {
        9: generate_text(9, 1),
        10: generate_text(10, 1),
        49: repeated_prefix + generate_text(38, 2),
        50: repeated_prefix + generate_text(39, 2),
    }
    actual = collect_by_doc_id(apply_quality_rules(documents(spark, texts)))
    assert {i: (row["base_failed"], row["kept"]) for i, row in actual.items()} == {
        doc_id: (doc_id in (9, 49), doc_id in (10, 50)) for doc_id in texts
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = rows_of(apply_quality_rules(odd_docs))
    expected = Counter((doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS)
    assert (
        Counter(tuple(row[name] for name in ["doc_id", *BASE]) for row in rows)
        == expected
    )
    assert all(
        row["kept"] == (row["n_words"] >= 60) for row in rows if row["doc_id"] != 5
    )
    assert rows_of(apply_quality_rules(no_docs)) == []


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    actual = collect_by_doc_id(queries.rule_verdicts(spark, sample_dir))
    docs = run_corpus_query(
        sample_dir,
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
    )
    assert all(
        [actual[doc["doc_id"]][name] for name in BASE] == plain_counts(doc["text"])
        for doc in docs
    )
    eval_docs = [
        doc
        for doc in docs
        if doc["quality"] is not None and not actual[doc["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean([actual[doc["doc_id"]]["kept"] == doc["quality"] for doc in eval_docs])
        > 0.98
    )
