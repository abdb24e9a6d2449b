"""Approximate substring matching within a maximum edit distance, using q-gram filtering and banded alignment.

A passage of `m` characters that matches with at most `k` edits shares at least `m + 1 - q * (k + 1)`
q-grams with the matched region (Jokinen and Ukkonen, 1991), and those hits lie on `k + 1` adjacent
diagonals of the alignment. Hits are counted in half-overlapping bands of diagonals (Rasmussen, Stoye
and Myers, 2006) with a sliding window over the item, and only passages that meet the threshold are
aligned. The filter has no false negatives, regardless of where in the item a match starts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickerloom.llm.words import (
    segment_ids,
    concat_ranges,
    slice_by_size,
    segment_offsets,
)

Index = dict[str, np.ndarray]

_HITS_PER_STEP = 1 << 19
_BANDS_PER_STEP = 1 << 12
_SLOTS_PER_GRAM = 16
# Sentinel that separates texts. It is outside the Unicode code point range.
_GAP = np.uint32(0x110000)
_MULTIPLIER = np.uint32(0x9E3779B1)


def normalised(text: str) -> np.ndarray:
    """Case-fold `text`, collapse whitespace and return its code points."""
    return np.frombuffer(" ".join(text.casefold().split()).encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class PassageSearch:
    """Approximate passage search with configurable match thresholds.

    A passage is any `passage_chars` consecutive characters of an item, or the whole item if it is
    shorter, so partial copies are found at any offset. Items shorter than `min_chars` are skipped
    because they would match by chance. A match allows `edit_percent` edits per 100 characters,
    capped for very short passages so that at least one q-gram stays intact.
    """

    passage_chars: int = 100
    min_chars: int = 20
    edit_percent: int = 8
    q: int = 9

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)

    def index(self, items: Sequence[str]) -> Index:
        """Concatenate the items and build an inverted index from q-gram hash to item and concatenated offset."""
        texts = [*map(normalised, items)]
        chars = np.concatenate([*texts, [_GAP]])
        sizes = np.array([*map(len, texts)], np.int64)
        n_grams = np.where(sizes >= max(self.min_chars, self.q), sizes - self.q + 1, 0)
        item = segment_ids(n_grams)
        offset = concat_ranges(segment_offsets(sizes), n_grams)
        n_slots = 2 << (_SLOTS_PER_GRAM * len(item) // 2).bit_length()
        slots = self._slots(chars, n_slots)[offset]
        order = np.argsort(slots)
        slot_counts = np.bincount(slots, minlength=n_slots)
        return {
            "chars": chars,
            "item_start": np.append(0, np.cumsum(sizes)),
            "lengths": np.minimum(sizes, self.passage_chars),
            "is_used": slot_counts > 0,
            "slot_start": np.append(0, np.cumsum(slot_counts)).astype(np.int32),
            "item": item[order].astype(np.int32),
            "offset": offset[order].astype(np.int32),
        }

    def matches(self, index: Index, texts: Sequence[str]) -> np.ndarray:
        """Return rows of (text, item, passage start in the item, edit distance, match end in the normalised text).

        Each matching (text, item) pair keeps the match with the fewest edits, breaking ties by earliest passage start.
        """
        padding = np.full(self._reach, _GAP)
        parts = [*map(normalised, texts)]
        chars = np.concatenate(
            [padding, *(segment for part in parts for segment in (part, padding))]
        )
        sizes = np.array([*map(len, parts)], np.int64)
        text_starts = segment_offsets(sizes + self._reach) + self._reach
        results = [np.empty((0, 5), np.int64)]
        for item, start, origin, min_edits in self._promising_passages(index, chars):
            text = np.searchsorted(text_starts, origin + self._reach) - 1
            results.append(
                self._verified(
                    index,
                    chars,
                    np.column_stack([text, item, start, min_edits, origin]),
                )
            )
        text, item, start, edits, end = _best_matches(np.concatenate(results))[0].T
        return np.column_stack(
            [text, item, start, edits, np.minimum(end - text_starts[text], sizes[text])]
        )

    @property
    def _reach(self) -> int:
        """Alignment window size in characters. Texts are padded by this much so no alignment spans two."""
        return self.passage_chars + 4 * self._band_step

    @property
    def _band_step(self) -> int:
        """Stride between bands, in diagonals. Bands are twice this wide, so every match fits within one."""
        return self.passage_chars * self.edit_percent // 100 + 1

    def _slots(self, chars: np.ndarray, n_slots: int) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions can only inflate hit counts."""
        hashes = np.zeros(max(len(chars) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
        return (hashes >> 33 - n_slots.bit_length()).astype(np.intp)

    def _promising_passages(
        self, index: Index, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate passages that meet the hit threshold within a band.

        Each batch holds the item, the passage start in the item, the `origin` for `_align`, and a lower
        bound on the edit distance derived from missing hits.
        """
        slots = self._slots(chars, len(index["is_used"]))
        positions = np.flatnonzero(index["is_used"].take(slots))
        slot_starts = index["slot_start"].take(slots[positions])
        n_hits = index["slot_start"].take(slots[positions] + 1) - slot_starts
        min_hits = self._needed_hits(index["lengths"])
        size = len(index["chars"])
        n_steps = (len(chars) + size) // self._band_step + 2
        for batch in slice_by_size(n_hits, _HITS_PER_STEP):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._reach),
            )
            entries = concat_ranges(slot_starts[batch], n_hits[batch])
            offsets = index["offset"].take(entries)
            diagonals = np.repeat(positions[batch] + size, n_hits[batch]) - offsets
            hits = (
                index["item"].take(entries).astype(np.int64) * n_steps
                + diagonals // self._band_step
            )
            half_bands, counts = np.unique(hits, return_counts=True)
            counts[:-1] += np.where(np.diff(half_bands) == 1, counts[1:], 0)
            bands = half_bands[counts >= min_hits[half_bands // n_steps]]
            if len(bands):
                item, step = np.divmod(bands, n_steps)
                band, offset, min_edits = self._dense_windows(
                    index, item, _offsets_by_band(bands, hits, offsets, size)
                )
                origin = (step[band] - 1) * self._band_step + offset - size
                yield item[band], offset - index["item_start"][
                    item[band]
                ], origin, min_edits

    def _needed_hits(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.budgets(lengths) + 1)

    def _dense_windows(
        self, index: Index, items: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band, offset and edit distance lower bound of each passage with enough `hits`.

        `items` holds the item of each band. Each hit generates the passages that have it as their first
        hit and extend far enough to include the last required hit.
        """
        size = len(index["chars"])
        item = items[hits // size]
        band_base = hits - hits % size
        lengths = index["lengths"][item]
        n_grams = lengths - self.q + 1
        last_idx = np.arange(len(hits)) + self._needed_hits(lengths) - 1
        last_hit = np.append(hits, len(items) * size).take(last_idx, mode="clip")
        low = np.maximum.reduce(
            [
                last_hit - n_grams + 1,
                np.append(0, hits[:-1] + 1),
                band_base + index["item_start"][item],
            ]
        )
        high = np.minimum(hits, band_base + index["item_start"][item + 1] - lengths)
        n_starts = np.maximum(high - low + 1, 0)
        first_idx = segment_ids(n_starts)
        starts = concat_ranges(low, n_starts)
        n_missing = n_grams[first_idx] - (
            np.searchsorted(hits, starts + n_grams[first_idx]) - first_idx
        )
        return *np.divmod(starts, size), -(-n_missing // self.q)

    def _verified(
        self, index: Index, chars: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Verify candidate rows of (text, item, start, min edits, origin) and return the best match per (text, item).

        The candidate with the smallest lower bound is aligned first. Those that cannot tie or beat it are pruned.
        """
        best, group_ids = _best_matches(candidates)
        best = self._aligned(index, chars, best)
        (start, min_edits), (best_start, best_edits) = (
            candidates.T[2:4],
            best[group_ids].T[2:4],
        )
        remaining = candidates[min_edits + (start > best_start) <= best_edits]
        aligned = np.concatenate([best, self._aligned(index, chars, remaining)])
        return _best_matches(
            aligned[aligned[:, 3] <= self.budgets(index["lengths"][aligned[:, 1]])]
        )[0]

    def _aligned(
        self, index: Index, chars: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Align the candidates and return a copy with the edit distance and match end in the last two columns."""
        aligned = candidates.copy()
        for batch_start in range(0, len(aligned), _BANDS_PER_STEP):
            _, item, start, edits, position = aligned[
                batch_start : batch_start + _BANDS_PER_STEP
            ].T
            edits[:], position[:] = self._align(index, chars, item, start, position)
        return aligned

    def _align(
        self,
        index: Index,
        chars: np.ndarray,
        item: np.ndarray,
        start: np.ndarray,
        origin: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each passage and the end position of its alignment.

        Edits before the first hit or after the last may leave the band, so it is widened on both sides.
        `origin` is where the passage would start in `chars` on the first diagonal of the widened band.
        """
        diagonals = np.arange(4 * self._band_step, dtype=np.int32)[:, None]
        region = chars.take(origin + np.arange(self._reach)[:, None], mode="clip")
        offsets = (
            index["item_start"][item] + start + np.arange(self.passage_chars)[:, None]
        )
        patterns = index["chars"].take(offsets, mode="clip")
        lengths = index["lengths"][item]
        costs = np.zeros((len(diagonals), len(item)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (region[row : row + len(diagonals)] != patterns[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - diagonals) + diagonals,
                costs,
            )
        return costs.min(0), origin + costs.argmin(0) + lengths


def _offsets_by_band(
    bands: np.ndarray, half_bands: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return the sorted, distinct hit offsets in either half of each band, encoded as `band_idx * size + offset`."""
    keys = []
    for first_half in (half_bands, half_bands - 1):
        band_idx = np.searchsorted(bands, first_half)
        in_band = bands.take(band_idx, mode="clip") == first_half
        keys.append(band_idx[in_band] * size + offsets[in_band])
    return np.unique(np.concatenate(keys))


def _best_matches(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row with the lowest (edits, start, position) per (text, item) group, and each input row's group id."""
    order = np.lexsort(rows.T[[4, 2, 3, 1, 0]])
    is_first = np.diff(rows[order, :2], axis=0, prepend=-1).any(1)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return rows[order[is_first]], group_ids
