"""Tests that token IDs round-trip through token files and match the tokenizer output."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curvecast.llm import queries, simple8b, tokenizing
from curvecast.llm.simple8b import IDS_PER_BLOCK
from curvecast.llm.token_files import (
    EncodedBatch,
    TokenFile,
    read_tokens,
    write_file,
    write_tokens,
)
from curvecast.llm.tokenizing import Encoder
from curvecast.llm.words import lengths_to_offsets
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, run_corpus_query, documents, generate_text

# Runs of token IDs, each described by (bit width, length).
RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=6)

# Fragments whose normalization and pre-tokenization may depend on the surrounding text.
TEXT_FRAGMENTS = [
    *"aB's.,!<|>-7 \n\t\x0b\x00\x1c\x85\u00a0\u0301\u0338\u200b=ΣİßǅÉ漢🙂",
    *[
        "'LL",
        "'re",
        "the",
        "The",
        "!!",
        "###",
        "J\u030c",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ],
]


def expected_ids(tokenizer_file: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def read_token_ids(spark, token_dir) -> list[tuple]:
    rows = sorted(
        rows_of(read_tokens(spark, str(token_dir))), key=lambda row: row["start"]
    )
    assert [row["start"] for row in rows] == lengths_to_offsets(
        [row["n_tokens"] for row in rows]
    )[:-1].tolist()
    return [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows]


def test_simple8b_matches_hand_computed_words():
    words, sizes = simple8b.encode(
        np.array([1, 2, 3, 2**15 - 1, 2**15, 5, 6, 2**32 - 1])
    )
    assert words[:3].tolist() == [
        12 << 60 | 1 | 2 << 15 | 3 << 30 | 2**15 - 1 << 45,
        13 << 60 | 2**15 | 5 << 20 | 6 << 40,
        15 << 60 | 2**32 - 1,
    ]
    assert (words[3:] >> 60).tolist() == [0, 0, 0, 0, 3, 4, 10] and sizes.tolist() == [
        10
    ]


@pytest.mark.parametrize(
    ("value", "size"), [(2**15 - 1, 256), (2**15, 257), (2**30 - 1, 512), (2**30, 513)]
)
def test_large_ids_use_escape_encoding(value, size):
    words, sizes = simple8b.encode(np.full(IDS_PER_BLOCK, value))
    assert (
        sizes.tolist() == [size]
        and (words[0] >> 60 == simple8b.ESCAPE_SELECTOR) == size % 2
    )


@settings(deadline=None)
@given(RUNS)
def test_simple8b_round_trip(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(rng.integers(0, 2**bits, length) for bits, length in runs),
        ]
    )
    words, sizes = simple8b.encode(ids)
    assert simple8b.decode(words, lengths_to_offsets(sizes)).tolist() == [
        *ids.tolist(),
        *[0] * (-len(ids) % IDS_PER_BLOCK),
    ]


def test_token_file_supports_range_reads_and_detects_corruption():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    batches = [
        EncodedBatch(np.array([7]), np.array([len(chunk)]), chunk)
        for chunk in np.split(ids, [3, 2048])
    ]
    assert write_file(sink, iter(batches), 10**6) == (3, 5000)
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    for start, end in [(0, 1), (1023, 1025), (1024, 2048), (4999, 5000), (0, 5000)]:
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(content[:-8]))
    with pytest.raises(ValueError, match="whole blocks"):
        simple8b.decode(np.zeros(4, np.uint64), np.array([0, 4]))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_SLOTS", 512)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 1300)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 9000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = np.random.default_rng(0)
    texts = [
        "".join(
            TEXT_FRAGMENTS[i]
            for i in rng.integers(0, len(TEXT_FRAGMENTS), rng.integers(0, 12))
        )
        for _ in range(20_000)
    ]
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    actual = []
    for offset in range(0, len(texts), 250):
        ids, counts = encoder.encode(pa.array(texts[offset : offset + 250]))
        actual += [chunk.tolist() for chunk in np.split(ids, np.cumsum(counts)[:-1])]
    assert encoder.works_by_word == by_word
    assert list(zip(texts, actual)) == list(zip(texts, expected_ids(path, texts)))


def test_document_order_is_preserved_across_files(
    spark, at_scale, tmp_path, tokenizer_file
):
    texts = {
        doc_id * 7 % 401: generate_text(doc_id % 50, doc_id) for doc_id in range(401)
    }
    manifest = rows_of(
        write_tokens(
            documents(spark, texts), str(tmp_path), tokenizer_file, 9, ids_per_file=3000
        )
    )
    assert len(manifest) > 4 and {row["file"] for row in manifest} == {
        path.name for path in tmp_path.glob("*.s8b")
    }
    (tmp_path / "tokens-of-a-lost-task.s8b").write_bytes(b"cut off")
    expected = expected_ids(tokenizer_file, [texts[doc_id] for doc_id in sorted(texts)])
    assert read_token_ids(spark, tmp_path) == [
        (doc_id, [*ids, 9]) for doc_id, ids in zip(sorted(texts), expected)
    ]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, texts), str(tmp_path), tokenizer_file, 9)


def test_edge_case_and_empty_inputs_round_trip(
    spark, odd_docs, no_docs, tmp_path, tokenizer_file
):
    write_tokens(odd_docs, str(tmp_path / "odd"), tokenizer_file, 1)
    actual, (doc_ids, texts) = read_token_ids(spark, tmp_path / "odd"), zip(
        *EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, _ in actual] == [None, None, *sorted(doc_ids[:-2])]
    expected = [
        (doc_id, [*ids, 1])
        for doc_id, ids in zip(doc_ids, expected_ids(tokenizer_file, texts))
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert (
        rows_of(write_tokens(no_docs, str(tmp_path / "none"), tokenizer_file, 1)) == []
    )
    assert read_token_ids(spark, tmp_path / "none") == []


def test_round_trip_summary_matches_tokenizer_output(spark, sample_dir, tokenizer_file):
    docs = run_corpus_query(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    start = 0
    expected = []
    for doc, ids in zip(
        docs, expected_ids(tokenizer_file, [doc["text"] for doc in docs])
    ):
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids) + 1,
                zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 1)),
            )
        )
        start += len(ids) + 1
    assert (
        sorted(
            tuple(row.values())
            for row in rows_of(queries.token_round_trip(spark, sample_dir))
        )
        == expected
    )
