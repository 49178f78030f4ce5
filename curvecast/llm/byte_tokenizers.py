"""Tokenizers whose tokens map to the exact bytes of a text, so that they can be compared by byte offset.

Both implementations encode text with a prefix space. Text is split into segments, mostly words, at boundaries that no
token can span. Results are stored in a fixed-size cache, so a segment is only tokenized on a cache miss.
"""

import json
import os
import string
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curvecast.llm.tokenizing import WordTokenCache, flatten_ids
from curvecast.llm.words import (
    Words,
    lengths_to_offsets,
    byte_lookup_table,
    from_blobs,
    to_blobs,
)

_PROBE_TEXT = (
    "One two's,  THREE\n\nfour.\t56 (7) é\r\nΟΔΟΣ 漢字 é ﬁ  x \n  - 'll\x0b\x0cend. "
)


class Segments(Words):
    """Non-empty texts, split losslessly between adjacent bytes wherever ``can_split[first, second]`` is true."""

    def __init__(self, texts: pa.Array, can_split: np.ndarray):
        self.data, self.text_bounds = from_blobs(texts, np.uint8)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = can_split.take(
            self.data[:-1].astype(np.uint16) << 8 | self.data[1:]
        )
        is_boundary[self.text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.bounds = np.searchsorted(offsets, self.text_bounds)
        self.counts = np.diff(self.bounds)


class ByteTokenizer(ABC):
    """Base class for tokenizers where token ``i`` decodes to the bytes ``spellings[i]``, of length ``lengths[i]``."""

    def __init__(self, token_bytes: list[bytes], can_split: np.ndarray):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self._may_cut, self._memory = can_split, None
        segments = Segments(pa.array([f" {_PROBE_TEXT}"]), can_split).spelled(
            slice(None)
        )
        segmented_ids = flatten_ids(
            self.encode_segments([segment.decode() for segment in segments])
        )[0].tolist()
        self.works_by_segment = len(segments) > 1 and [
            segmented_ids
        ] == self.encode_texts([_PROBE_TEXT])

    @abstractmethod
    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, encoded with a prefix space."""

    @abstractmethod
    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Return the token ids of each segment, encoded without adding a prefix space."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts`` and return the flattened token ids and the token count per text.

        A text gets no tokens if it is empty or if its tokens do not decode to exactly a space followed by the text.
        """
        prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        if self.works_by_segment:
            ids, counts, is_lossless = self._by_segment(
                Segments(prefixed, self._may_cut)
            )
        else:
            ids, counts = flatten_ids(self.encode_texts(texts.to_pylist()))
            is_lossless = self._spell(ids, counts, prefixed)
        return mask_id_runs(
            ids, counts, is_lossless & (pc.binary_length(prefixed).to_numpy() > 1)
        )

    def _by_segment(
        self, segments: Segments
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self._memory or self._memory.is_full():
            self._memory = WordTokenCache(np.min_scalar_type(len(self.spellings)))
        hashes = segments.hashes()
        cache_idx = self._memory.find(hashes)
        misses = np.flatnonzero(cache_idx == 0)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_segments = segments.spelled(misses[first_idx])
        ids, counts = flatten_ids(
            self.encode_segments([segment.decode() for segment in new_segments])
        )
        # Segments that fail to round-trip are cached with no ids.
        is_lossless = self._spell(ids, counts, pa.array(new_segments, pa.binary()))
        cache_idx[misses] = self._memory.add(
            new_hashes, *mask_id_runs(ids, counts, is_lossless)
        )[inverse]
        ids, counts = self._memory.ids_of(cache_idx)
        return ids, segments.totals(counts), segments.totals(counts == 0) == 0

    def _spell(
        self, ids: np.ndarray, counts: np.ndarray, expected: pa.Array
    ) -> np.ndarray:
        """Check whether each run of ``counts[i]`` ids decodes to the bytes ``expected[i]``."""
        data, offsets = from_blobs(self.spellings.take(ids), np.uint8)
        return pc.equal(
            to_blobs(data, np.diff(offsets[lengths_to_offsets(counts)])), expected
        ).to_numpy(zero_copy_only=False)


def mask_id_runs(
    ids: np.ndarray, counts: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop each run of ``counts[i]`` flattened ids where ``keep_mask[i]`` is false, and set its count to 0."""
    return (
        (ids, counts)
        if keep_mask.all()
        else (ids[keep_mask.repeat(counts)], counts * keep_mask)
    )


class ByteLevelBpe(ByteTokenizer):
    """A byte-level ``tokenizers`` tokenizer loaded from JSON. Special tokens in the input are treated as plain text."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        added_tokens = self._tokenizer.get_added_tokens_decoder()

        # Visible Latin-1 characters map to their own byte. All other bytes are assigned code points from 256 upward.
        visible = [code for code in range(33, 256) if chr(code).isprintable()]
        byte_decoder = dict(enumerate(sorted({*range(256)} - {*visible}), 256))
        token_bytes = [b""] * (max(self._tokenizer.get_vocab().values()) + 1)
        for token, token_id in self._tokenizer.get_vocab().items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )

        pre_config = self._tokenizer.pre_tokenizer and json.loads(
            self._tokenizer.pre_tokenizer.__getstate__()
        )
        has_default_splits = bool(pre_config and pre_config.get("use_regex")) and all(
            t.special for t in added_tokens.values()
        )
        super().__init__(token_bytes, self._usual_cuts() & has_default_splits)

    @staticmethod
    def _usual_cuts() -> np.ndarray:
        """Return a mask of byte pairs that the default pre-tokenizer regex always splits.

        These are non-whitespace followed by whitespace, and an ASCII letter followed by punctuation or a digit.
        """
        spaces = [
            chr(code) for code in range(0x3001) if chr(code).isspace() or code == 0x180E
        ]
        not_space_end = ~byte_lookup_table(
            bytes(space.encode()[-1] for space in spaces)
        )
        is_letter, is_punct_or_digit = (
            byte_lookup_table(s.encode())
            for s in (string.ascii_letters, string.punctuation + string.digits)
        )
        return np.outer(not_space_end, byte_lookup_table(b" \t\n")) | np.outer(
            is_letter, is_punct_or_digit
        )

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self.encode_segments([f" {text}" for text in texts])

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]


class SentencePieces(ByteTokenizer):
    """A tokenizer backed by a SentencePiece model that adds its own prefix space."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._opening_ids = len(self._model.encode("\n"))
        token_bytes = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]
        data, offsets = from_blobs(pa.array(token_bytes), np.uint8)
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
        # Split only at UTF-8 character boundaries, and only between bytes that are never adjacent within a piece.
        can_split = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        can_split[data[interior_idx - 1], data[interior_idx]] = False
        super().__init__(
            token_bytes, can_split & (ord("\n") not in data[interior_idx - 1])
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1) if texts else []

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        # A newline never merges with what follows, so prepending one isolates the segment from the prefix space.
        return [
            ids[self._opening_ids :]
            for ids in self.encode_texts([f"\n{segment}" for segment in segments])
        ]


def load_tokenizer(content: bytes) -> ByteTokenizer:
    """Load a tokenizer from the contents of a ``tokenizers`` JSON file or a SentencePiece model file."""
    return (
        ByteLevelBpe(content)
        if content.lstrip().startswith(b"{")
        else SentencePieces(content)
    )
