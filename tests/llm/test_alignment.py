"""Test lockstep token alignment against a reference that intersects the byte offsets of full texts."""

import hashlib
import itertools
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from curvecast.llm import alignment, queries, tokenizing
from curvecast.llm.alignment import (
    align_texts,
    align_tokens,
    count_links,
    compute_link_support,
)
from curvecast.llm.byte_tokenizers import load_tokenizer
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_corpus_query,
    documents,
    generate_text,
)

TOKENIZER_FILES = [queries.tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0᠎  　﻿�",
    *"'.,;()-_*/<>10",
    "  ",
    " ",
    " ",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "'ll",
    "s",
    "the",
    "The",
    "ing",
    "é",
    "à",
    "é",
    "Жук",
    "漢字",
    "🙂",
    "ﬁ",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that runs both libraries on the full text and returns groups as pairs of ID lists."""
    a = Tokenizer.from_file(TOKENIZER_FILES[0])
    b = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
    a.encode_special_tokens = True

    def decode_b_token(token_id: int) -> bytes:
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        a_encoding = a.encode(f" {text}", add_special_tokens=False)
        b_ids = b.encode(text or "")
        if not text or b"".join(map(decode_b_token, b_ids)) != f" {text}".encode():
            return []
        a_count_by_end = {
            end: count
            for count, end in enumerate(
                itertools.accumulate(map(len, a_encoding.tokens), initial=0)
            )
        }
        b_ends = itertools.accumulate(
            (len(decode_b_token(token_id)) for token_id in b_ids), initial=0
        )
        boundaries = [
            (a_count_by_end[end], count)
            for count, end in enumerate(b_ends)
            if end in a_count_by_end
        ]
        a_ids = a_encoding.ids
        return [
            (a_ids[i:k], b_ids[j:m])
            for (i, j), (k, m) in itertools.pairwise(boundaries)
        ]

    return compute_groups


def groups_in(row: dict) -> list[tuple[list[int], list[int]]]:
    boundaries = [(0, 0), *zip(row["a_cuts"], row["b_cuts"], strict=True)]
    assert boundaries[-1] == (len(row["a_ids"]), len(row["b_ids"]))
    groups = [
        (row["a_ids"][i:k], row["b_ids"][j:m])
        for (i, j), (k, m) in itertools.pairwise(boundaries)
    ]
    links = dict(zip(zip(row["linked_a"], row["linked_b"]), row["linked_times"]))
    assert links == Counter((a[-1], b[-1]) for a, b in groups)
    return groups


def summarize_alignments(groups_by_id: dict) -> dict[int, dict]:
    links = {
        doc_id: [(a[-1], b[-1]) for a, b in groups]
        for doc_id, groups in groups_by_id.items()
    }
    counts = Counter(itertools.chain(*links.values()))
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}

    def summarize_document(groups: list, doc_links: list) -> dict:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return {
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(doc_links),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in doc_links),
            "count_sum": sum(counts[link] for link in doc_links),
            "groups_sha256": serialized
            and hashlib.sha256(serialized.encode()).hexdigest(),
        }

    return {
        doc_id: summarize_document(groups, links[doc_id])
        for doc_id, groups in groups_by_id.items()
    }


def test_groups_are_independent_of_segment_and_lane_boundaries(
    plain_groups, monkeypatch
):
    monkeypatch.setattr(alignment, "LANE_TOKENS", 5)
    monkeypatch.setattr(tokenizing, "_SLOTS", 512)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 1300)
    a, b = (load_tokenizer(Path(file).read_bytes()) for file in TOKENIZER_FILES)
    assert a.works_by_segment and b.works_by_segment
    for seed in range(40):
        rng = random.Random(seed)
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(400)
        ] + ["a▁b", " "]
        rows = pa.table(align_texts(pa.array(texts), a, b)).to_pylist()
        assert dict(zip(texts, map(groups_in, rows))) == {
            text: plain_groups(text) for text in texts
        }


def test_falls_back_to_full_text_when_segmentation_is_unsupported(plain_groups):
    stripping_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    stripping_tokenizer.normalizer = normalizers.Replace("o'", "")
    a = load_tokenizer(stripping_tokenizer.to_str().encode())
    b = load_tokenizer(Path(TOKENIZER_FILES[1]).read_bytes())
    rows = pa.table(
        align_texts(pa.array(["at six o'clock", "at seven", ""]), a, b)
    ).to_pylist()
    assert not a.works_by_segment and list(map(groups_in, rows)) == [
        [],
        plain_groups("at seven"),
        [],
    ]


def test_links_tied_for_max_count_are_all_marked_best(spark, at_scale):
    rows = [
        (1, [5, 6], [9, 9], [2, 1]),
        (2, [6, 7, 7], [9, 9, 8], [1, 1, 4]),
        (3, [], [], []),
    ]
    schema = "doc_id bigint, linked_a array<int>, linked_b array<int>, linked_times array<int>"
    aligned_df = spark.createDataFrame(rows, schema)
    counts = {tuple(row.values()) for row in rows_of(count_links(aligned_df))}
    assert counts == {
        (5, 9, 2, True),
        (6, 9, 2, True),
        (7, 9, 1, False),
        (7, 8, 4, True),
    }
    assert {
        tuple(row.values()) for row in rows_of(compute_link_support(aligned_df))
    } == {(1, 3, 3, 6), (2, 6, 5, 19)}


def test_alignment_is_symmetric(spark, plain_groups):
    (row,) = rows_of(
        align_tokens(
            documents(spark, {1: generate_text(400, 1)}), *TOKENIZER_FILES[::-1]
        )
    )
    assert groups_in(row) == [
        group[::-1] for group in plain_groups(generate_text(400, 1))
    ]


def test_edge_case_rows(spark, odd_docs, no_docs, plain_groups, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = summarize_alignments(
        {doc_id: plain_groups(text) for doc_id, text in EDGE_CASE_TEXTS.items()}
    )
    assert (
        collect_by_doc_id(queries.tokenizer_alignment(spark, str(tmp_path))) == expected
    )
    assert rows_of(compute_link_support(align_tokens(no_docs, *TOKENIZER_FILES))) == []


def test_query_matches_per_document_reference(spark, sample_dir, plain_groups):
    docs = run_corpus_query(sample_dir, "SELECT doc_id, text FROM documents")
    expected = summarize_alignments(
        {doc["doc_id"]: plain_groups(doc["text"]) for doc in docs}
    )
    assert collect_by_doc_id(queries.tokenizer_alignment(spark, sample_dir)) == expected
