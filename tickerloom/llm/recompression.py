"""Recompression (Jeż, 2015) of a word sequence, used to select an anchor symbol for each window of words.

Each round replaces every run of equal symbols with one symbol, partitions the alphabet into a left
and a right set, and merges every adjacent left-right pair into one symbol. Symbol names and the
partition are derived from content hashes, so all tasks agree on them without a shared dictionary,
and identical passages get identical symbols except near their boundaries.

Each symbol also tracks its context: the words that were examined to form it. A symbol whose
context lies inside a window is formed in every copy of that window. The window's anchor is the
longest such symbol, so identical windows always have the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickerloom.llm.words import SpanHashes, hash_columns, mix_bits, window_starts

_INFINITY = np.int32(1 << 30)


class Symbols(NamedTuple):
    """A sequence of symbols: their names (content hashes), lengths in words, and context bounds."""

    name: np.ndarray
    length: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor. `is_first` marks one span per anchor occurrence."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    is_first: np.ndarray


def find_anchor_spans(
    hashes: np.ndarray, words_per_text: np.ndarray, window: int
) -> AnchorSpans:
    """Group the windows of the texts, given as word hashes, into spans that share an anchor.

    An anchor is hashed together with its context, which makes it more selective without missing matches.
    A window that contains no symbol's full context, such as one inside a long run, is its own anchor.
    """
    starts = window_starts(words_per_text, window)
    if not len(starts):
        return AnchorSpans(starts, starts, np.empty(0, np.uint64), np.empty(0, bool))
    all_symbols = Symbols(
        *map(np.concatenate, zip(*_iter_new_symbols(hashes, _rounds_for(window))))
    )
    candidates = all_symbols.take(
        np.flatnonzero(all_symbols.context_end - window <= all_symbols.context_start)
    )
    longest_idx = _longest_in_windows(candidates, len(hashes), window)[starts]
    boundaries = np.flatnonzero(
        (np.diff(longest_idx, prepend=-1) != 0) | (longest_idx < 0)
    )
    span_starts = starts[boundaries]
    symbol_idx = longest_idx[boundaries]
    span_hashes = SpanHashes(hashes)
    anchors = span_hashes(span_starts, span_starts + window)
    selected = candidates.take(symbol_idx[symbol_idx >= 0])
    anchors[symbol_idx >= 0] = hash_columns(
        selected.name, span_hashes(selected.context_start, selected.context_end)
    )
    is_first = symbol_idx < 0
    is_first[np.unique(symbol_idx, return_index=True)[1]] = True
    return AnchorSpans(
        span_starts, np.diff(boundaries, append=len(starts)), anchors, is_first
    )


def _rounds_for(window: int) -> int:
    """Return the rounds needed for a typical context (`9 * (4 / 3) ** rounds - 8` words) to cover 60% of a window."""
    return max(1, int(np.log((0.6 * window + 8) / 9) / np.log(4 / 3)))


def _iter_new_symbols(hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the symbols created by each compression step."""
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols = Symbols(hashes, np.ones_like(positions), positions, positions + 1)
    for round_number in range(rounds):
        for compress in (_compress_runs, _compress_pairs):
            symbols, new_idx = compress(symbols, round_number)
            yield symbols.take(new_idx)


def _compress_runs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols. A run's context includes both neighbours, since they determine its bounds."""
    starts = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    ends = np.append(starts[1:], len(symbols.name))
    name = symbols.name[starts]
    length = symbols.length[starts]
    new_idx = np.flatnonzero(ends - starts > 1)
    run_lengths = ends[new_idx] - starts[new_idx]
    name[new_idx] = hash_columns(
        name[new_idx], run_lengths, np.full(len(new_idx), round_number)
    )
    length[new_idx] *= run_lengths.astype(np.int32)
    context = (
        np.append(-_INFINITY, symbols.context_start)[starts],
        np.append(symbols.context_end, _INFINITY)[ends],
    )
    return Symbols(name, length, *context), new_idx


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. Merging depends on the next symbol for a left symbol, and the previous for a right one."""
    is_left = mix_bits(symbols.name + np.uint64(round_number)) >> 63 > 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    starts = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    name = symbols.name[starts]
    length = symbols.length[starts]
    new_idx = np.flatnonzero(is_pair_start[starts])
    name[new_idx] = hash_columns(name[new_idx], symbols.name[starts[new_idx] + 1])
    length[new_idx] += symbols.length[starts[new_idx] + 1]
    last_read_idx = starts + is_left[starts]
    context = (
        np.append(-_INFINITY, symbols.context_start)[last_read_idx],
        np.append(symbols.context_end, _INFINITY)[last_read_idx],
    )
    return Symbols(name, length, *context), new_idx


def _longest_in_windows(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """Return, for the window at each word, the index of the longest symbol whose context it contains, or -1.

    Each symbol is a candidate for a range of windows. That range is written to a sparse table as two
    power-of-two ranges, which are then pushed down level by level. Ties are broken by name and then by
    index, so every copy of a window selects the same symbol.
    """
    first_window = np.maximum(symbols.context_end - window, 0)
    level = np.frexp(symbols.context_start - first_window + 1)[1].astype(np.int64) - 1
    rank = np.minimum(symbols.length, 255).astype(np.int64) << 23 | (
        symbols.name >> 41
    ).astype(np.int64)
    priority = rank << 32 | np.arange(1, len(first_window) + 1)
    table = np.zeros((window.bit_length(), n_words), np.int64)
    for start in (first_window, symbols.context_start + 1 - (1 << level)):
        np.maximum.at(table.ravel(), level * n_words + start, priority)
    for upper in range(len(table) - 1, 0, -1):
        half = 1 << upper - 1
        np.maximum(table[upper - 1], table[upper], out=table[upper - 1])
        np.maximum(
            table[upper - 1, half:], table[upper, :-half], out=table[upper - 1, half:]
        )
    return (table[0] & 0xFFFFFFFF) - 1
