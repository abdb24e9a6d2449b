"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned integers, in independently decodable blocks.

The top four bits of a 64-bit word are a selector, which gives the count and bit width of the values in
the 60-bit payload, packed lowest bits first. A value of `2 ** 60 - 1` or more is escaped: it is stored as
an all-ones word followed by two ordinary single-value words with its low and high 32 bits.
"""

import numpy as np

from tickerloom.llm.words import concat_ranges, segment_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_PAYLOAD_MASK = np.uint64((1 << 60) - 1)
_SINGLE_VALUE_SELECTOR = np.uint64(15 << 60)
_ESCAPE = _SINGLE_VALUE_SELECTOR | _PAYLOAD_MASK
_LOW_32_MASK = np.uint64((1 << 32) - 1)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed words and the word count of each block of `BLOCK_VALUES` values. No word spans two blocks."""
    if not len(values):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    best_selectors = _densest_selectors(values)
    starts = _word_starts(_COUNTS.astype(np.uint8)[best_selectors])
    selectors = best_selectors[starts]
    values = values.astype(np.uint64)
    payloads = np.bitwise_or.reduceat(
        np.minimum(values, _PAYLOAD_MASK) << _shifts(selectors), starts
    )
    words = selectors.astype(np.uint64) << 60 | payloads
    escape_idx = np.flatnonzero(words == _ESCAPE)
    escaped_values = values[starts[escape_idx]]
    halves = (
        _SINGLE_VALUE_SELECTOR
        | np.column_stack([escaped_values & _LOW_32_MASK, escaped_values >> 32]).ravel()
    )
    block_ids = np.append(starts, np.repeat(starts[escape_idx], 2)) // BLOCK_VALUES
    return np.insert(words, np.repeat(escape_idx + 1, 2), halves), np.bincount(
        block_ids
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode packed words into values. The input must consist of complete blocks."""
    escape_idx = np.flatnonzero(words == _ESCAPE)
    escaped_values = words[escape_idx + 1] & _LOW_32_MASK | words[escape_idx + 2] << 32
    words = np.delete(words, np.append(escape_idx + 1, escape_idx + 2))
    selectors = (words >> 60).astype(np.intp)
    counts = _COUNTS[selectors]
    masks = (np.uint64(1) << _BITS[selectors]) - np.uint64(1)
    values = np.repeat(words, counts) >> _shifts(selectors) & np.repeat(masks, counts)
    values[segment_offsets(counts)[words == _ESCAPE]] = escaped_values
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    selectors = np.full(len(values), 15, np.uint8)
    rolling_max, window = values, 1
    for count, bits in zip(_COUNTS[-2::-1].tolist(), _BITS[-2::-1].tolist()):
        rolling_max = np.maximum(
            rolling_max[: window - count], rolling_max[count - window :]
        )
        window = count
        fits = (rolling_max < 1 << bits) & (
            remaining_in_block[: len(rolling_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Return the positions where greedy packing starts a new word. The scan is vectorised across blocks."""
    is_word_start = np.zeros(len(counts), bool)
    cursors = np.arange(0, len(counts), BLOCK_VALUES)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + counts[cursors]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(counts))]
    return np.flatnonzero(is_word_start)


def _shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each value within its word, given the words' selectors."""
    counts = _COUNTS[selectors]
    return concat_ranges(np.zeros_like(counts), counts).view(np.uint64) * np.repeat(
        _BITS[selectors], counts
    )
