"""Test that each CLI command reads an input table and writes its operator's output."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from curvecast.llm import queries
from curvecast.llm.cli import main
from tests.compare import rows_of
from tests.llm.corpus import documents, apply_random_edits, generate_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the CLI inputs: one table for documents, labels and chat turns, a benchmark table, and a dummy key."""
    input_dir = tmp_path_factory.mktemp("commands")
    docs_df = documents(
        spark,
        {
            1: generate_text(60, 1),
            2: apply_random_edits(generate_text(60, 1), 3, 0),
            3: generate_text(60, 3),
        },
    )
    extra_columns = ["1 AS quality", "doc_id AS conv_id", "0 AS turn", "'user' AS role"]
    docs_df.selectExpr("*", *extra_columns).coalesce(1).write.parquet(
        f"{input_dir}/docs"
    )
    docs_df.filter("doc_id = 3").selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{input_dir}/items"
    )
    (input_dir / "key").write_text("made-up key\n")
    return input_dir


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("judge", 3),
        ("keep-good --labels {folder}/docs", 3),
        ("deduplicate --threshold 0.5", 2),
        ("remove-repeats --min-words 5", 3),
        ("decontaminate --benchmark {folder}/items", 2),
        ("replace-personal-data --key-file {folder}/key", 3),
        ("mix --total-tokens 360", 6),
        ("shard --shards 2", 3),
        ("format-chats", 3),
    ],
)
def test_command_writes_expected_row_count(spark, folder, tmp_path, command, rows):
    main([*command.format(folder=folder).split(), f"{folder}/docs", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows


def test_encoding_writes_token_files(spark, folder, tmp_path, tokenizer_file):
    main(
        [
            "encode",
            f"{folder}/docs",
            str(tmp_path),
            "--tokenizer-file",
            tokenizer_file,
            "--end-id",
            "1",
        ]
    )
    assert (
        len(list(tmp_path.glob("*.s8b")))
        == spark.read.parquet(f"{tmp_path}/manifest").count()
        > 0
    )


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that runs a command on the given texts and collects its output rows."""

    def run_command(texts: dict[int, str], command: str, *options: str) -> list[dict]:
        docs_df = spark.createDataFrame(
            list(texts.items()), "doc_id bigint, text string"
        )
        docs_df.selectExpr("*", "'en' AS lang").coalesce(1).write.parquet(
            f"{tmp_path}/{command}/docs"
        )
        main(
            [
                command,
                f"{tmp_path}/{command}/docs",
                f"{tmp_path}/{command}/out",
                *options,
            ]
        )
        return rows_of(spark.read.parquet(f"{tmp_path}/{command}/out"))

    return run_command


def test_packing_preserves_all_token_ids(written, tokenizer_file):
    texts = {1: "the cat " * 9, 2: "a dog", 3: ""}
    rows = written(
        texts,
        "pack",
        "--tokenizer-file",
        tokenizer_file,
        "--end-id",
        "1",
        "--capacity",
        "8",
    )
    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = [
        token_id
        for text in texts.values()
        for token_id in [*encode(text, add_special_tokens=False).ids, 1]
    ]
    assert sorted(np.frombuffer(b"".join(row["ids"] for row in rows), "<u4")) == sorted(
        expected
    )
    assert sorted(row["n_tokens"] for row in rows) == [7, 8, 8]


def test_vocabulary_link_counts_match_alignments(written):
    texts = {1: "unbelievably small words", 2: "small words, small deeds"}
    a_file, b_file = map(queries.tokenizer_file, queries.ALIGNED_TOKENIZERS)
    options = "--a-file", a_file, "--b-file", b_file
    expected = Counter(
        (row["a_ids"][a - 1], row["b_ids"][b - 1])
        for row in written(texts, "align", *options)
        for a, b in zip(row["a_cuts"], row["b_cuts"])
    )
    links = {
        (row["a_id"], row["b_id"]): row["count"]
        for row in written(texts, "link-vocabularies", *options)
    }
    assert links == expected and max(links.values()) == 3


def test_phrase_mining_respects_options(written):
    options = "--most-words 2 --least-count 3 --top 1".split()
    rows = written(
        {1: "Ad hoc. " * 3, 2: "red wine, red car, " * 3}, "mine-phrases", *options
    )
    assert [(row["phrase"], row["a"], row["score"]) for row in rows] == [
        ("ad hoc", 3, 1_000_000)
    ]


def test_pii_replacement_includes_known_names(spark, written, folder, tmp_path):
    # This name is fictitious.
    spark.sql(
        "SELECT 'Quorvath' AS name, 'family' AS kind, 'either' AS gender"
    ).write.parquet(f"{tmp_path}/names")
    options = "--key-file", f"{folder}/key", "--known-names", f"{tmp_path}/names"
    (row,) = written(
        {1: "we met Ilvo Quorvath there"}, "replace-personal-data", *options
    )
    assert row["n_replaced"] == 1 and not {"Ilvo", "Quorvath"} & set(
        row["text"].split()
    )
