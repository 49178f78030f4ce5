"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import itertools
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from curvecast.llm.frames import cache_per_worker
from curvecast.llm.words import Words, byte_lookup_table, concat_ranges

_SLOTS = 2**22
_REMEMBERED_WORDS = 2**21
_REMEMBERED_IDS = 2**23
_PUNCTUATION = '!"#$%&()*,-./:;?'
_IS_PUNCTUATION = byte_lookup_table(_PUNCTUATION.encode())
_PROBE_TEXT = (
    " One two's,  THREE\n\nfour.\t56 (7) é\r\nΟΔΟΣ 漢字 - 'll\x0b\x0cend "
    + " ".join(
        f"{letter}a{mark}{mark}b{mark}7"
        for letter, mark in zip(string.ascii_uppercase, itertools.cycle(_PUNCTUATION))
    )
)


def flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the length of each list."""
    return np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )


def _write_or_grow(array: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Return ``array`` with ``values`` written at ``offset``, in place if they fit and in a larger copy otherwise."""
    if offset + len(values) > len(array):
        return np.concatenate([array[:offset], values.astype(array.dtype)])
    array[offset : offset + len(values)] = values
    return array


class WordTokenCache:
    """Cache of token ids keyed by word hash. Entry indices start at 1, and a slot collision evicts the older entry."""

    def __init__(self, id_dtype: np.dtype):
        self._slots = np.zeros(_SLOTS, np.int32)
        self._ids = np.zeros(_REMEMBERED_IDS, id_dtype)
        self._hashes = np.zeros(_REMEMBERED_WORDS, np.uint64)
        self._ends = np.zeros(_REMEMBERED_WORDS, np.int32)
        self._last = 0

    def is_full(self) -> bool:
        return (
            self._last >= 0.9 * _REMEMBERED_WORDS
            or self._ends[self._last] >= 0.9 * _REMEMBERED_IDS
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index for each word hash, or 0 on a cache miss."""
        entry_indices = self._slots.take((hashes % _SLOTS).view(np.int64))
        return entry_indices * (self._hashes.take(entry_indices) == hashes)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache distinct words with their concatenated token ids and return their entry indices."""
        next_index = self._last + 1
        id_offset = int(self._ends[self._last])
        self._hashes, self._ids = _write_or_grow(
            self._hashes, next_index, hashes
        ), _write_or_grow(self._ids, id_offset, ids)
        self._ends, self._last = _write_or_grow(
            self._ends, next_index, id_offset + np.cumsum(counts)
        ), self._last + len(hashes)
        self._slots[hashes % _SLOTS] = entry_indices = np.arange(
            next_index, self._last + 1
        )
        return entry_indices

    def ids_of(self, entry_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given entries and the token count per entry."""
        starts = self._ends.take(entry_indices - 1)
        counts = self._ends.take(entry_indices) - starts
        return self._ids.take(concat_ranges(starts, counts)).astype(np.uint32), counts


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Words are then
    tokenized only when missing from a fixed-size cache, which makes encoding several times faster.
    If the tokenizer also ignores case and splits on punctuation, both are applied up front to reduce cache misses.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Unsafe to normalise: added tokens match verbatim, and combining accents may compose differently by case.
        added_tokens = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._delicate = "|".join(["[\u0300-\u036f]", *added_tokens])
        self.works_by_word = not re.search(
            r"\s", "".join(added_tokens)
        ) and self._is_harmless(Words(pa.array([_PROBE_TEXT])))
        self._may_simplify = self._is_harmless(
            self._simple_words(pa.array([_PROBE_TEXT]))
        )
        self._may_skip_to_model = not any(map(str.isalpha, added_tokens)) and all(
            self._by_model(word) == self._tokenize([word])[0]
            for word in ("a", "the", string.ascii_lowercase * 9)
        )
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._memory = WordTokenCache(self._id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. ``texts`` must not contain nulls."""
        if not self.works_by_word:
            return flatten_ids(self._tokenize(texts.to_pylist()))
        if self._memory.is_full():
            self._memory = WordTokenCache(self._id_type)
        words = self._simple_words(texts) if self._may_simplify else Words(texts)
        hashes = words.hashes()
        entry_indices = self._memory.find(hashes)
        misses = np.flatnonzero(entry_indices == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entry_indices[misses] = self._memory.add(
            new_hashes, *self._by_word(words.spelled(misses[first_indices]))
        )[inverse]
        ids, counts = self._memory.ids_of(entry_indices)
        return ids, words.totals(counts)

    def _simple_words(self, texts: pa.Array) -> Words:
        """Split texts into words. Where safe, lowercase ASCII letters and split off the punctuation following them."""
        skip_normalisation = pc.match_substring_regex(
            texts, self._delicate, ignore_case=True
        )
        words = Words(pc.if_else(skip_normalisation, texts, pc.ascii_lower(texts)))
        offsets = np.flatnonzero(words.data - ord("!") <= ord("?") - ord("!"))
        offsets = offsets[
            _IS_PUNCTUATION[words.data[offsets]]
            & (words.data[offsets - 1] - ord("a") < 26)
        ]
        text_indices = np.searchsorted(words.text_bounds, offsets, side="right") - 1
        words.cut_at(
            offsets[~skip_normalisation.to_numpy(zero_copy_only=False)[text_indices]]
        )
        return words

    def _is_harmless(self, probe_words: Words) -> bool:
        decoded_words = [
            word.decode() for word in probe_words.spelled(np.arange(len(probe_words)))
        ]
        return [*itertools.chain(*self._tokenize(decoded_words))] == self._tokenize(
            [_PROBE_TEXT]
        )[0]

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _by_model(self, word: str) -> list[int]:
        """Tokenize directly with the model. Only valid for words unaffected by normalisation and pre-tokenization."""
        return [token.id for token in self._tokenizer.model.tokenize(word)]

    def _by_word(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        flagged_words = [
            (
                word.decode(),
                self._may_skip_to_model and word.isalpha() and word.islower(),
            )
            for word in words
        ]
        slow_path_ids = iter(
            self._tokenize(
                [word for word, use_fast_path in flagged_words if not use_fast_path]
            )
        )
        return flatten_ids(
            [
                self._by_model(word) if use_fast_path else next(slow_path_ids)
                for word, use_fast_path in flagged_words
            ]
        )


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Wrap ``Encoder.encode`` for use in tasks, appending ``end_id`` to each text. Only the driver needs the file."""
    get_encoder = cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = get_encoder().encode(texts)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    return encode
