"""Tests that each pipeline stage's results propagate to the output token files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from curvecast.llm.mixing import build_mixture
from curvecast.llm.queries import MIN_QUALITY_SCORE, read_corpus_table, quality_score
from curvecast.llm.token_files import read_tokens, token_count
from tests.compare import column_values, grouped, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

ITEM = generate_text(30, seed=9000)
SHORT_ITEM = generate_text(7, seed=9001)
CLEAN_DOCS = {doc_id: generate_text(120, doc_id, 300) for doc_id in range(240)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(120, doc_id, 300).replace(" ", "### ")
    for doc_id in range(300, 380)
}
REJECTED_DOCS = LOW_QUALITY_DOCS | {
    400: CLEAN_DOCS[0],
    401: apply_random_edits(CLEAN_DOCS[1], 1, 0),
    402: f"{generate_text(90, 402, 300)} {apply_random_edits(ITEM, 2, 0)}",
}
REJECTED_DOCS[403] = (
    f"{generate_text(60, 403, 300)} {SHORT_ITEM} {generate_text(53, 404, 300)}"
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a test corpus in which the first 60 clean documents and all rejected documents have source "rare"."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | REJECTED_DOCS
    docs_df = documents(
        spark, texts, ["common" if 60 <= doc_id < 240 else "rare" for doc_id in texts]
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 400 AND doc_id % 2 = 0").selectExpr(
        "doc_id", "int(doc_id < 300) AS quality"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (2, SHORT_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_decontaminates_and_mixes(
    spark, data_dir, tmp_path
):
    rows = sorted(
        rows_of(corpus_pipeline.run(spark, data_dir, str(tmp_path))),
        key=lambda row: row["start"],
    )
    assert read_tokens(spark, str(tmp_path)).count() == len(rows)
    counts = Counter(column_values(rows, "doc_id").tolist())
    assert counts.keys() <= CLEAN_DOCS.keys()
    assert {counts[doc_id] for doc_id in range(60)} == {1, 2} and {
        counts[doc_id] for doc_id in range(60, 240)
    } == {0, 1}


@pytest.mark.parametrize("is_stored", [True, False])
def test_token_files_preserve_mixture_order_and_weights(
    spark, at_scale, configured, tokenizer_file, tmp_path, is_stored
):
    # One source has one token per word and the other has several, so weighting by word count would fail this test.
    texts = {
        doc_id: "the cat " * 20 if doc_id % 4 else generate_text(8, doc_id)
        for doc_id in range(4000)
    }
    docs_df = documents(
        spark, texts, ["plain" if doc_id % 4 else "odd" for doc_id in texts]
    )
    mixed_df = corpus_pipeline.mix(spark, docs_df, "")
    if is_stored:
        mixed_df.write.option("parquet.block.size", 4000).parquet(f"{tmp_path}/mixed")
        configured(
            {
                "spark.sql.files.maxPartitionBytes": "9000",
                "spark.sql.files.openCostInBytes": "1",
            }
        )
        mixed_df = spark.read.parquet(f"{tmp_path}/mixed")
    actual = sorted(
        rows_of(corpus_pipeline.encode(spark, mixed_df, "")),
        key=lambda row: row["start"],
    )
    expected = sorted(
        rows_of(build_mixture(docs_df, tokens=token_count(spark, tokenizer_file))),
        key=lambda row: row["position"],
    )
    assert (
        column_values(actual, "doc_id").tolist()
        == column_values(expected, "doc_id").tolist()
    )
    for rows in (actual[:600], actual):
        tokens = column_values(rows, "n_tokens")
        weight = grouped(expected, "source")["odd"][0]["weight"]
        assert tokens[
            column_values(rows, "doc_id") % 4 == 0
        ].sum() / tokens.sum() == pytest.approx(weight, abs=0.03)


def test_each_filter_stage_removes_only_expected_documents(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for (_, stage), expected_removed in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [LOW_QUALITY_DOCS.keys(), {400, 401}, {402, 403}],
    ):
        retained_ids = column_values(rows_of(stage(spark, docs_df, data_dir)), "doc_id")
        assert (CLEAN_DOCS | REJECTED_DOCS).keys() - set(
            retained_ids
        ) == expected_removed


def test_classifier_filters_edge_case_rows_by_text_only(
    spark, data_dir, odd_docs, no_docs
):
    reindexed_df = documents(
        spark, dict(enumerate(text or "" for _, text in EDGE_CASE_ROWS))
    )
    scores = dict(
        reindexed_df.select("doc_id", quality_score(spark, data_dir)).collect()
    )
    filtered_df = corpus_pipeline.keep_good(spark, odd_docs, data_dir)
    expected = Counter(
        row
        for index, row in enumerate(EDGE_CASE_ROWS)
        if scores[index] >= MIN_QUALITY_SCORE
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in rows_of(filtered_df))
        == expected
        and expected[8, EDGE_CASE_TEXTS[8]] == 2
    )
    assert (
        filtered_df.columns == odd_docs.columns
        and rows_of(corpus_pipeline.keep_good(spark, no_docs, data_dir)) == []
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        pytest.param("near_duplicates", EDGE_CASE_TEXTS.items(), id="near_duplicates"),
        pytest.param(
            "decontamination",
            [row for row in EDGE_CASE_ROWS if row[0] is not None],
            id="decontamination",
        ),
        pytest.param("source_mixing", EDGE_CASE_TEXTS.items(), id="source_mixing"),
    ],
)
def test_handles_edge_cases_and_empty_input(
    spark, data_dir, odd_docs, no_docs, tmp_path, name, expected
):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    stage(spark, odd_docs, data_dir).write.parquet(f"{tmp_path}/{name}")
    stored_df = spark.read.parquet(f"{tmp_path}/{name}")
    assert Counter(
        (row["doc_id"], row["text"]) for row in rows_of(stored_df)
    ) == Counter(expected)
    assert (
        stored_df.columns == odd_docs.columns
        and rows_of(stage(spark, no_docs, data_dir)) == []
    )


def test_edge_case_rows_are_encoded_in_storage_order(
    spark, odd_docs, no_docs, tokenizer_file, tmp_path
):
    odd_docs.write.parquet(f"{tmp_path}/odd")
    stored_rows = [
        row
        for file in sorted(tmp_path.glob("odd/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = [
        (row["doc_id"], len(encode(row["text"] or "", add_special_tokens=False)) + 1)
        for row in stored_rows
    ]
    encoded_df = corpus_pipeline.encode(
        spark, spark.read.parquet(f"{tmp_path}/odd"), ""
    ).orderBy("start")
    assert [(row["doc_id"], row["n_tokens"]) for row in rows_of(encoded_df)] == expected
    assert rows_of(corpus_pipeline.encode(spark, no_docs, "")) == []
