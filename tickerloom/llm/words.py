"""NumPy helpers for a task's texts: dictionary-encoded words, word sequence hashes, and index ranges."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_BYTES_PER_ROW = 128
# SplitMix64 multipliers. Each is odd and therefore invertible modulo 2^64.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, concatenated in order. Word `i` is `vocabulary[codes[i]]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, consistent across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(pa.array(is_word)).dictionary_encode()
    word_counts = segment_sums(is_word, pc.list_value_length(token_lists).to_numpy())
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-null string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64)
    return np.frombuffer(data, np.uint8)[
        bounds[values.offset] : bounds[values.offset + len(values)]
    ]


def strings_from_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Build a string array from the concatenated bytes in `data` and each string's byte length."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds `target_size` by at most one item."""
    boundaries = np.flatnonzero(
        np.diff(segment_offsets(sizes) // target_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(sizes)])
    ]


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Group whole texts into slices of about `target_bytes` to bound the memory used by derived arrays."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW,
        target_bytes,
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by applying `slice_texts_by_bytes` to their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], target_bytes)
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in the concatenated array."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each position in the concatenated array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum(dtype=np.int64)) + np.repeat(
        starts - segment_offsets(lengths), lengths
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments."""
    sums = np.zeros(len(lengths), np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, segment_offsets(lengths)[lengths > 0], dtype=np.int64
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert concatenated segments to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(values)
    )


def window_starts(word_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of every sliding window of `window_size` words that fits within one text."""
    return concat_ranges(
        segment_offsets(word_counts), np.maximum(word_counts - window_size + 1, 0)
    )


def window_coverage_mask(
    n_words: int, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask over `n_words` positions, true where covered by a window beginning at one of `starts`."""
    window_ends = np.zeros(n_words, np.int64)
    window_ends[starts] = starts + window_size
    return np.maximum.accumulate(window_ends) > np.arange(n_words)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def hash_columns(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    hashes = mix_bits(first.astype(np.uint64, copy=False) + np.uint64(_GAMMA))
    for column in others:
        hashes = mix_bits(hashes + column.astype(np.uint64, copy=False))
    return hashes


class SpanHashes:
    """Compute the polynomial hash of any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.append(
            np.uint64(0), np.cumsum(hashes * self._powers(_GAMMA, len(hashes)))
        )
        self._shifts = self._powers(pow(_GAMMA, -1, 1 << 64), len(hashes))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        return np.cumprod(np.full(n, base, np.uint64))
