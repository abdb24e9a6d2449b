"""Good-Turing discounting of low counts for a single n-gram order, as used in Katz back-off."""

from collections.abc import Sequence

import numpy as np

MAX_DISCOUNTED_COUNT = 5
N_TOTALS = MAX_DISCOUNTED_COUNT + 3

# Katz back-off does not discount larger counts. We subtract at least this much from every count; otherwise
# a context with only frequent successors would have no back-off mass, giving unseen words zero probability.
MIN_DISCOUNT = 0.05
# Discount used when the estimate is not between 0 and the raw count, as happens in very small corpora.
FALLBACK_DISCOUNT = 0.5


def count_totals(counts: np.ndarray) -> np.ndarray:
    """Return the token count, type count and counts of counts for `Discounts`. All are additive across shards."""
    counts_of_counts = np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
    )
    return np.array([counts.sum(), len(counts), *counts_of_counts[1:]], np.int64)


class Discounts:
    """Applies Good-Turing discounts to positive counts."""

    def __init__(self, totals: Sequence[int]):
        self.n_tokens, self.n_types, *self._types_seen = totals
        low_count_discounts = [
            self._taken_from(count) for count in range(1, MAX_DISCOUNTED_COUNT + 1)
        ]
        self._taken = np.array([0, *low_count_discounts, MIN_DISCOUNT])

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return counts - self._taken[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def freed_share(self) -> float:
        """Return the probability mass reserved for unseen n-grams, or 1.0 if there are no tokens."""
        counts_of_counts = self._types_seen[:MAX_DISCOUNTED_COUNT]
        total_discount = self._taken[1:] @ [
            *counts_of_counts,
            self.n_types - sum(counts_of_counts),
        ]
        return total_discount / self.n_tokens if self.n_tokens else 1.0

    def _taken_from(self, count: int) -> float:
        counts_of_counts = [0, *self._types_seen]
        cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * counts_of_counts[
            MAX_DISCOUNTED_COUNT + 1
        ]
        if not counts_of_counts[count] or cutoff_mass >= counts_of_counts[1]:
            return FALLBACK_DISCOUNT
        estimate = (count + 1) * counts_of_counts[count + 1] / counts_of_counts[count]
        correction = cutoff_mass / counts_of_counts[1]
        adjusted_count = (estimate - count * correction) / (1 - correction)
        return (
            max(count - adjusted_count, MIN_DISCOUNT)
            if 0 < adjusted_count <= count
            else FALLBACK_DISCOUNT
        )
