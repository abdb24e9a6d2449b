"""Parity sketches and an exact Jaccard similarity join over a bounded number of sets.

Each member of a set flips one bit of its sketch. Shared members cancel when two sketches are XORed,
so their Hamming distance is at most the size of the sets' symmetric difference. A sketch is an array
of chunks. Sets that differ in `d` members differ in at most `d` chunks, so by the pigeonhole
principle they agree on at least one of any `d + 1` chunks.

A chunk holds only one or two members, so it must be very wide to be selective: conceptually, it has
one bit per possible hash. It is stored in two XOR-linear 64-bit forms: a folded bitmap for computing
distances, and the XOR of its members' hashes for use as a join key.

The number of chunks depends on the size band: band `b` covers sizes in `(2 ** (b - 1), 2 ** b]`.
Two sets are compared in the band of the larger set.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickerloom.llm.words import (
    SpanHashes,
    hash_columns,
    segment_ids,
    concat_ranges,
    segment_sums,
    segment_offsets,
)

_SPARE_CHUNKS = 64


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes, concatenated into a flat array."""

    members: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        return Sets(
            self.members[
                concat_ranges(segment_offsets(self.sizes)[indices], self.sizes[indices])
            ],
            self.sizes[indices],
        )

    def each(self) -> list[np.ndarray]:
        """Split the members into one array per set."""
        return np.split(self.members, np.cumsum(self.sizes))[:-1]


class Signatures(NamedTuple):
    """Hashes of each non-zero chunk and its position, ordered by sketch. Sketch `i` belongs to set `owner[i]`."""

    hashes: np.ndarray
    per_sketch: np.ndarray
    owner: np.ndarray
    band: np.ndarray


def shingle_sets(word_hashes: np.ndarray, word_counts: np.ndarray, width: int) -> Sets:
    """Return each text's distinct shingles of `width` words.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    n_shingles = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = concat_ranges(segment_offsets(word_counts), n_shingles)
    shingles = SpanHashes(word_hashes)(
        starts, starts + np.repeat(np.minimum(word_counts, width), n_shingles)
    )
    text_offsets = segment_offsets(n_shingles)[n_shingles > 0]
    for text_shingles in np.split(shingles, text_offsets):
        text_shingles.sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[text_offsets] = True
    return Sets(shingles[is_distinct], segment_sums(is_distinct, n_shingles))


@dataclass(frozen=True)
class ParityJoin:
    """Bounds and sketches for a set similarity join with a Jaccard threshold of `percent`%."""

    percent: int

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any similar set."""
        return sizes * (100 - self.percent) // self.percent

    def signatures(self, sets: Sets) -> Signatures:
        """Sketch each non-empty set in every size band that could contain a similar set of equal or greater size."""
        min_band = _size_band(sets.sizes)
        n_bands = np.where(
            sets.sizes > 0,
            _size_band(sets.sizes * 100 // self.percent) - min_band + 1,
            0,
        )
        set_ids = segment_ids(n_bands)
        band = concat_ranges(min_band, n_bands)
        banded_sets = sets.take(set_ids)
        n_chunks = self._n_chunks(band)
        chunks = _xor_by_chunk(banded_sets, banded_sets.members, n_chunks)
        nonzero_indices = np.flatnonzero(chunks)
        nonzero_counts = segment_sums(chunks != 0, n_chunks)
        chunk_ids = nonzero_indices + np.repeat(
            (band << 48) - segment_offsets(n_chunks), nonzero_counts
        )
        return Signatures(
            hash_columns(chunk_ids, chunks[nonzero_indices]),
            nonzero_counts,
            set_ids,
            band,
        )

    def spanning_links(
        self, sets: Sets, components: np.ndarray, is_new: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges that merge `components` exactly as all similar pairs involving an `is_new` set would.

        `sets` must be sorted by descending size. Pairs already in the same component are skipped, so a
        group of near-duplicates takes about one comparison per member. `components` is updated in place.
        """

        def can_merge(i: int, candidates: np.ndarray) -> np.ndarray:
            return (components[candidates] != components[i]) & (
                is_new[candidates] | is_new[i]
            )

        members = sets.each()
        for i, j in self.close_pairs(sets, can_merge):
            if components[j] != components[i] and self.overlap(members[i], members[j]):
                components[components == components[j]] = components[i]
                yield i, j

    def close_pairs(
        self, sets: Sets, pair_filter: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs that pass the size and sketch filters. `sets` must be sorted by descending size.

        `pair_filter` takes a set index and an array of later indices, and returns a mask of those to consider.
        """
        sizes, bands = sets.sizes, _size_band(sets.sizes)
        candidate_ends = np.searchsorted(
            -100 * sizes, -self.percent * sizes, side="right"
        )
        for band in np.unique(bands[:-1]):
            in_band = np.flatnonzero(bands == band)
            start = in_band[0]
            set_ids = np.arange(in_band[0], candidate_ends[in_band[-1]])
            n_chunks = np.full(len(set_ids), self._n_chunks(band))
            sketches = _build_parity_sketches(sets.take(set_ids), n_chunks).reshape(
                len(set_ids), -1
            )
            for i in in_band:
                candidates = np.arange(i + 1, candidate_ends[i])
                candidates = candidates[pair_filter(i, candidates)]
                distance = np.bitwise_count(
                    sketches[candidates - start] ^ sketches[i - start]
                ).sum(1, np.int64)
                for j in candidates[
                    self._allows(distance, sizes[i] + sizes[candidates])
                ]:
                    yield i, j

    def overlap(self, left: np.ndarray, right: np.ndarray) -> int:
        """Return the intersection size if the two sets meet the similarity threshold, otherwise 0."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return (
            n_shared
            if 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)
            else 0
        )

    def _allows(self, difference: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def _n_chunks(self, band: np.ndarray) -> np.ndarray:
        """Return 1.5 times the pigeonhole bound plus spare chunks, so empty and frequent chunks can be skipped."""
        return self.max_difference(1 << band) * 3 // 2 + _SPARE_CHUNKS


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _build_parity_sketches(sets: Sets, n_chunks: np.ndarray) -> np.ndarray:
    return _xor_by_chunk(sets, np.uint64(1) << (sets.members & 63), n_chunks)


def _xor_by_chunk(sets: Sets, values: np.ndarray, n_chunks: np.ndarray) -> np.ndarray:
    """XOR the members' `values` within each chunk of each set, and return the concatenated sketches."""
    chunk_indices = (sets.members >> 33).view(np.int64) * np.repeat(
        n_chunks, sets.sizes
    ) >> 31
    chunks = np.zeros(n_chunks.sum(), np.uint64)
    np.bitwise_xor.at(
        chunks, np.repeat(segment_offsets(n_chunks), sets.sizes) + chunk_indices, values
    )
    return chunks
