"""Per-document text statistics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from curvecast.llm.frames import make_text_udf
from curvecast.llm.words import (
    Words,
    byte_lookup_table,
    combine_hashes,
    coverage_mask,
    to_blobs,
    window_hashes,
)

REPEAT_WORDS = 5

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of five that the text has twice or more",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines whose last word ends a sentence",
    "n_sentences": "words that end in a single . ! or ?",
    "n_letters": "ASCII letters and all code points beyond ASCII",
    "n_capitals": "ASCII capitals",
    "n_plain_words": "words that begin with a letter and end with one, but for one punctuation mark",
    "n_distinct_words": "different words",
}

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_SENTENCE_TERMINATORS = byte_lookup_table(b".!?")
_PUNCTUATION = byte_lookup_table(b".,;:!?")
_LETTERS = byte_lookup_table(
    bytes(code for code in range(256) if code > 127 or chr(code).isalpha())
)


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, words.text_bounds[:-1], dtype=np.int64)

    data = words.data
    last_byte = data[words.ends - 1]
    second_last_byte = data[words.ends - 2]
    has_plain_ending = _LETTERS[last_byte] | (
        _PUNCTUATION[last_byte] & _LETTERS[second_last_byte]
    )
    return {
        "word_chars": words.totals(words.ends - words.starts)
        - count_per_text(data & 0xC0 == 0x80),
        "n_symbols": count_per_text(_SYMBOLS.take(data)),
        "n_letters": count_per_text(((data | 0x20) - ord("a") < 26) | (data >= 0xC0)),
        "n_capitals": count_per_text(data - ord("A") < 26),
        "n_plain_words": words.totals(_LETTERS[data[words.starts]] & has_plain_ending),
    }


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    ends_sentence = (
        _SENTENCE_TERMINATORS[words.data[words.ends - 1]]
        & ~_SENTENCE_TERMINATORS[words.data[words.ends - 2]]
    )
    line_ends = np.flatnonzero(words.data == ord("\n")) + 1
    line_codes = (
        to_blobs(words.data, np.diff(line_ends, prepend=0))
        .dictionary_encode()
        .indices.to_numpy()
    )
    cumulative_words = np.searchsorted(words.starts, line_ends)
    has_word = np.diff(cumulative_words, prepend=0) > 0
    text_indices = np.searchsorted(words.text_bounds, line_ends[has_word]) - 1
    is_duplicate = pd.Index(
        text_indices * len(line_codes) + line_codes[has_word]
    ).duplicated()
    return {
        "n_sentences": words.totals(ends_sentence),
        "n_lines": np.bincount(text_indices, minlength=len(words.counts)),
        "n_dup_lines": np.bincount(
            text_indices[is_duplicate], minlength=len(words.counts)
        ),
        "n_closed_lines": np.bincount(
            text_indices[ends_sentence[cumulative_words[has_word] - 1]],
            minlength=len(words.counts),
        ),
    }


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    text_word_hashes = combine_hashes(words.hashes(), words.owners().view(np.uint64))
    ngram_starts = words.window_starts(REPEAT_WORDS)
    duplicate_starts = ngram_starts[
        pd.Index(
            window_hashes(text_word_hashes, REPEAT_WORDS)[ngram_starts]
        ).duplicated(keep=False)
    ]
    return {
        "n_repeat_words": words.totals(
            coverage_mask(duplicate_starts, duplicate_starts + REPEAT_WORDS, len(words))
        ),
        "n_distinct_words": words.totals(~pd.Index(text_word_hashes).duplicated()),
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute ``STATISTICS`` for each text in an Arrow array."""
    words = Words(texts)
    counts = (
        {"n_words": words.counts}
        | _character_counts(words)
        | _line_counts(words)
        | _repetition_counts(words)
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def compute_text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text as a struct of longs. All fields are 0 for null or empty text."""
    return make_text_udf(measure, ", ".join(f"{name} bigint" for name in STATISTICS))(
        text
    )
