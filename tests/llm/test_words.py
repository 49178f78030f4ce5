"""Tests that vectorized word operations match their string-based equivalents."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curvecast.llm.frames import deduplicate_by_id, rebatch_by_key
from curvecast.llm.words import Words, slice_by_bytes, window_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, split_on_whitespace

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    " ",
    "\n",
    "\t",
    "\x1f",
    "漢",
    "abcdefgh",
    "x" * 30,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_uniquely_identify_ngrams(texts, ngram_size):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_on_whitespace(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled(np.arange(len(words))) == [
        word.encode() for word in itertools.chain(*expected)
    ]
    ngrams = [
        tuple(doc_words[i : i + ngram_size])
        for doc_words in expected
        for i in range(len(doc_words) - ngram_size + 1)
    ]
    hashes = window_hashes(words.hashes(), ngram_size)[
        words.window_starts(ngram_size)
    ].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slice_by_bytes_splits_only_between_texts():
    texts = pa.array(["aaaa", None, "b" * 50, "cc", "dd", "e" * 8, "f"])
    assert [texts[rows].to_pylist() for rows in slice_by_bytes(texts, 10)] == [
        ["aaaa", None, "b" * 50],
        ["cc"],
        ["dd", "e" * 8],
        ["f"],
    ]


def test_groups_are_not_split_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4], [5, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4],
        [5, 5],
    ]


def test_deduplicate_by_id_preserves_all_columns(odd_docs):
    deduplicated_df = deduplicate_by_id(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(deduplicated_df).items()
    } == EDGE_CASE_TEXTS
