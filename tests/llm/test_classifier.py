"""Test that the SVM converges to its optimum and the quality model generalizes to held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curvecast.llm import queries
from curvecast.llm.classifier import (
    NUM_FEATURES,
    ClassifierSettings,
    fit_quality_model,
    log_count_ratios,
    extract_ngram_features,
)
from curvecast.llm.linear_svm import fit_platt_scaling, dual_coordinate_descent, sigmoid
from tests.compare import column_values, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    run_corpus_query,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows: list):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def scores(model, docs_df) -> list[dict]:
    return rows_of(
        docs_df.select(
            "doc_id", model.score(docs_df.sparkSession, F.col("text")).alias("score")
        )
    )


def make_word_order_corpus(num_docs: int) -> dict[int, str]:
    """Generate texts where only the order of two words distinguishes odd IDs from even IDs."""
    return {
        i: f"{generate_text(6, i, 30)} {'well not' if i % 2 else 'not well'} {generate_text(6, -i, 30)}"
        for i in range(num_docs)
    }


def test_coordinate_descent_matches_known_solution():
    rows = [
        (np.array([0]), np.array([2.0])),
        (np.array([0]), np.array([-2.0])),
        (np.array([0]), np.array([9.0])),
    ]
    weights, bias = dual_coordinate_descent(
        rows.__getitem__, np.array([1, -1, 1]), 1, cost=10
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


def test_coordinate_descent_minimizes_objective():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(300, 5))
    signs = np.sign(inputs @ np.arange(5) + 1 + rng.normal(size=300))
    solution = np.append(
        *dual_coordinate_descent(
            lambda row: (np.arange(5), inputs[row]), signs, 5, cost=0.1
        )
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.1 * np.maximum(0, 1 - signs * (inputs @ params[:5] + params[5])).sum()
        )

    assert objective(solution) <= 1.005 * min(
        objective(solution + step) for step in rng.normal(0, 0.03, (2000, 6))
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    ) == pytest.approx((3, -1), abs=0.1)


def test_features_are_independent_of_batching():
    texts = ["a b", "b b c", "", "c", None, "C."]
    text_indices, features = extract_ngram_features(pa.array(texts))
    expected = [
        extract_ngram_features(pa.array([text], pa.string()))[1].tolist()
        for text in texts
    ]
    assert [features[text_indices == i].tolist() for i in range(len(texts))] == expected


def test_log_count_ratios_use_document_frequency(spark, at_scale):
    rows = [("a a a b", 1), ("a c", 1), ("c c d", 0)] * 30
    counts = np.ones((2, NUM_FEATURES))
    for text, label in rows:
        counts[label, extract_ngram_features(pa.array([text]))[1]] += 1
    probs = counts / counts.sum(axis=1, keepdims=True)
    expected = np.where(counts.sum(axis=0) > 2, np.log(probs[1] / probs[0]), 0)
    assert np.allclose(
        log_count_ratios(spark.createDataFrame(rows, "text string, label int")),
        expected,
    )


def test_learns_bigrams_from_bounded_sample_regardless_of_partitioning(spark, request):
    docs_df = documents(spark, make_word_order_corpus(1000))
    labels_df = labels(spark, [(i, i % 2) for i in range(800)])
    settings = ClassifierSettings(sample_documents=300, sample_bytes=15_000)
    model = fit_quality_model(docs_df, labels_df, settings)
    assert all(
        (row["score"] > 0.5) == row["doc_id"] % 2
        for row in scores(model, docs_df.filter("doc_id >= 800"))
    )
    request.getfixturevalue("at_scale")
    refit_model = fit_quality_model(docs_df.repartition(5), labels_df, settings)
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.bias == model.bias
    )


def test_scores_match_dense_projected_gradient_svm(spark):
    texts = make_word_order_corpus(300)
    quality = {i: int(i % 2 != (i % 23 == 0)) for i in texts}
    docs_df = documents(spark, texts)
    ngrams = [
        extract_ngram_features(pa.array([text]))[1].tolist() for text in texts.values()
    ]
    train_ids = sorted(
        row["doc_id"] for row in rows_of(docs_df.filter(F.xxhash64("text") % 5 != 0))
    )
    calibration_ids = sorted(texts.keys() - train_ids)

    neg_counts, pos_counts = (
        Counter(ngram for i in train_ids if quality[i] == label for ngram in ngrams[i])
        for label in (0, 1)
    )
    scale = (neg_counts.total() + NUM_FEATURES) / (pos_counts.total() + NUM_FEATURES)
    ratios = {
        ngram: math.log((pos_counts[ngram] + 1) / (neg_counts[ngram] + 1) * scale)
        for ngram in neg_counts + pos_counts
    }
    scaled = (
        [
            ratio * (ngram in doc_ngrams) / len(doc_ngrams) ** 0.5
            for ngram, ratio in ratios.items()
        ]
        for doc_ngrams in map(set, ngrams)
    )
    inputs = np.array([[*row, 1] for row in scaled])
    signed_inputs = inputs[train_ids] * [[2 * quality[i] - 1] for i in train_ids]
    gram_matrix = signed_inputs @ signed_inputs.T
    duals = np.zeros(len(train_ids))
    step = 1 / np.linalg.eigvalsh(gram_matrix)[-1]
    for _ in range(20_000):
        duals = np.clip(duals + step * (1 - gram_matrix @ duals), 0, 1)
    margins = inputs @ (duals @ signed_inputs)
    slope, intercept = fit_platt_scaling(
        margins[calibration_ids], np.array([quality[i] for i in calibration_ids])
    )

    actual = scores(
        fit_quality_model(docs_df, labels(spark, list(quality.items()))),
        docs_df.orderBy("doc_id"),
    )
    assert column_values(actual, "score") == pytest.approx(
        sigmoid(slope * margins + intercept), abs=0.02
    )


def test_edge_case_rows(spark, odd_docs, no_docs):
    valid_labels = [(1, 0), (2, 0), (6, 1), (8, 1), (9, 1)]
    noisy_labels_df = with_conflicting_columns(
        labels(
            spark,
            [
                *valid_labels,
                (8, 1),
                (None, 1),
                (3, None),
                (4, 0),
                (4, 1),
                (5, 7),
                (99, 0),
            ],
        )
    )
    model = fit_quality_model(odd_docs, noisy_labels_df)
    assert np.array_equal(
        model.weights, fit_quality_model(odd_docs, labels(spark, valid_labels)).weights
    )
    actual = scores(model, odd_docs)
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in actual
    )
    assert len({row["score"] for row in actual if row["doc_id"] in (1, 2, 3)}) == 1
    assert set(
        column_values(
            scores(fit_quality_model(no_docs, noisy_labels_df), odd_docs), "score"
        )
    ) == {0.5}
    assert (
        column_values(
            scores(
                fit_quality_model(odd_docs, labels(spark, valid_labels[2:])), odd_docs
            ),
            "score",
        ).min()
        > 0.5
    )
    assert scores(model, no_docs) == []


def test_query_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = collect_by_doc_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in actual.values())
    held_out_labels = [
        row
        for row in run_corpus_query(sample_dir, "FROM labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                actual[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.97
    )

    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_doc_id(queries.quality_scores(spark, str(tmp_path))) == actual
