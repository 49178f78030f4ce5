"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word select how many ids are packed into the other sixty, with the first id in the
lowest bits. Ids are encoded in word-aligned blocks of ``IDS_PER_BLOCK``, so any block can be decoded from its offset
alone.

Selector 1 is the escape. It starts a block whose ids are too wide to benefit from bit packing, and its word indicates
whether each following word holds four plain 16-bit ids or two 32-bit ids. A block therefore never exceeds its
plain-encoded size by more than one word.
"""

import numpy as np

from curvecast.llm.words import lengths_to_offsets, concat_ranges

IDS_PER_BLOCK = 1024
ESCAPE_SELECTOR = 1

# Ids per word and bits per id for the sixteen selectors, followed by the two plain layouts.
COUNTS = np.array([240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 4, 2])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 16, 32])

_ONE_ID, _PLAIN_16, _PLAIN_32 = 15, 16, 17


def _densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position, without crossing a block boundary."""
    selectors = np.full(blocks.shape, _ONE_ID, np.uint8)
    window_max, window_size = blocks, 1
    for selector in [*range(_ONE_ID - 1, ESCAPE_SELECTOR, -1), 0]:
        while window_size < COUNTS[selector]:
            step = min(window_size, COUNTS[selector] - window_size)
            window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
            window_size = window_size + step
        fits = window_max < 2 ** int(BITS[selector])
        if not fits.any():
            break
        np.copyto(selectors[:, : fits.shape[1]], selector, where=fits)
    return selectors.ravel()


def _word_start_mask(selectors: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where greedy packing starts a word. Each step advances all blocks by one word."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS.take(selectors.take(positions))
        positions = positions[positions % IDS_PER_BLOCK != 0]
    return is_start


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids``, zero-padded to whole blocks, and return the packed words and the word count of each block."""
    values = np.concatenate(
        [ids.astype(np.uint32), np.zeros(-len(ids) % IDS_PER_BLOCK, np.uint32)]
    )
    blocks = values.reshape(-1, IDS_PER_BLOCK)
    layouts = _densest_selectors(blocks)
    is_start = _word_start_mask(layouts).reshape(blocks.shape)

    plain_layouts = np.where(blocks.max(axis=1) < 2**16, _PLAIN_16, _PLAIN_32)
    escaped = np.flatnonzero(
        np.count_nonzero(is_start, axis=1) > IDS_PER_BLOCK // COUNTS[plain_layouts] + 1
    )
    layouts.reshape(blocks.shape)[escaped] = plain_layouts[escaped, None]
    is_start[escaped] = (
        np.arange(IDS_PER_BLOCK) % COUNTS[plain_layouts[escaped], None] == 0
    )

    starts = np.flatnonzero(is_start)
    layouts = layouts[starts]
    words = np.empty(len(starts), "<u8")
    for layout in np.flatnonzero(np.bincount(layouts)).tolist():
        word_idx = np.flatnonzero(layouts == layout)
        positions = starts[word_idx]
        packed = np.full(
            len(word_idx), layout << 60 if layout <= _ONE_ID else 0, np.uint64
        )
        for slot in range(COUNTS[layout]):
            packed |= values[slot:].take(positions).astype(np.uint64) << int(
                slot * BITS[layout]
            )
        words[word_idx] = packed

    sizes = np.count_nonzero(is_start, axis=1)
    words = np.insert(
        words,
        lengths_to_offsets(sizes)[escaped],
        (ESCAPE_SELECTOR << 60 | plain_layouts[escaped]).astype(np.uint64),
    )
    sizes[escaped] += 1
    return words, sizes


def decode(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode whole blocks into ids. Block ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""
    layouts = (words >> 60).astype(np.uint8)
    is_escaped = layouts[offsets[:-1]] == ESCAPE_SELECTOR
    escape_offsets = offsets[:-1][is_escaped]
    lengths = np.diff(offsets)[is_escaped] - 1
    layouts[concat_ranges(escape_offsets + 1, lengths)] = np.repeat(
        words[escape_offsets].astype(np.uint8), lengths
    )

    starts = lengths_to_offsets(COUNTS.take(layouts, mode="clip"))
    if not np.array_equal(starts[offsets], np.arange(len(offsets)) * IDS_PER_BLOCK):
        raise ValueError("the words do not add up to whole blocks")
    ids = np.zeros(starts[-1], "<u4")
    for layout in np.flatnonzero(
        np.bincount(layouts, minlength=len(BITS)) * BITS
    ).tolist():
        word_idx = np.flatnonzero(layouts == layout)
        bits = int(BITS[layout])
        positions = starts[word_idx]
        packed = words[word_idx]
        for slot in range(COUNTS[layout]):
            ids[slot:][positions] = (packed >> slot * bits & 2**bits - 1).astype(
                np.uint32
            )
    return ids
