"""A suffix array over the word ids of one shard, with vectorised multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tagtide.llm.arrays import run_start_mask

# Terminates a word sequence. It never matches any id, including itself, so matches cannot cross it.
SEPARATOR_ID = -1


class Matches(NamedTuple):
    """The patterns at ``starts`` share a prefix of ``length`` words with the suffixes ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``ids``, which must end with a separator. ``order`` holds word positions in suffix order."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.order = _sort_suffixes(ids)

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of ``patterns``, extending matches by one word per step until none remain."""
        starts = np.flatnonzero(patterns != SEPARATOR_ID)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while True:
            target_ids = patterns[starts + length]
            low = self._first_from(target_ids, length, low, high)
            high = self._first_from(target_ids + 1, length, low, high)
            has_match = (low < high) & (target_ids != SEPARATOR_ID)
            if not has_match.any():
                return
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            yield Matches(length, starts, low, high)

    def _first_from(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose word id at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.ids[self.order[middle] + depth] < target_ids[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties on each pass (Larsson and Sadakane, 2007)."""
    order = np.flatnonzero(ids != SEPARATOR_ID)
    separators = np.flatnonzero(ids == SEPARATOR_ID)
    ranks = ids.astype(np.int64) + len(separators)
    ranks[separators] = np.arange(len(separators))
    tied_indices = np.arange(len(order))
    prefix_length = 1
    while len(tied_indices):
        tied_suffixes = order[tied_indices]
        keys = ranks[tied_suffixes] << 32 | ranks[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied_indices] = tied_suffixes = tied_suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[tied_suffixes] = np.maximum.accumulate(tied_indices * is_run_start) + len(
            separators
        )
        tied_indices = tied_indices.compress(
            ~(is_run_start & np.roll(is_run_start, -1))
        )
        prefix_length = 2 * prefix_length
    return order
