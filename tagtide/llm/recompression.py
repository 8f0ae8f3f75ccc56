"""Recompression (Jeż, 2015): each round replaces runs, then pairs, of symbols with new symbols.

A new symbol is identified by a hash of the symbols it replaces, and that hash determines whether it is the left or
right side of a pair. All tasks therefore produce the same symbols and pairings without coordination.

Identical passages are parsed identically, except near their boundaries. To make this precise, each symbol tracks
its context: the range of words inspected to build it. The same symbol is formed wherever those words occur.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tagtide.llm.arrays import combine_hashes, run_offsets

_PLACE_BITS, _NAME_BITS = 32, 16
# Each round compresses runs once and pairs several times, as runs are rare and add a symbol of context per side.
_STEPS_PER_ROUND = 7


class Symbols(NamedTuple):
    """Symbol ``i`` spans ``edges[i + 1] - edges[i]`` words, and its context is the word range ``low[i]:high[i]``."""

    names: np.ndarray
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the anchor's context for the window beginning at each word.

    The anchor is a high-level symbol whose context lies inside the window, falling back to the whole window if
    there is none. Equal windows thus have equal anchors at equal offsets, and adjacent windows usually share one.
    """
    # Symbols this long are already rare enough. Ranking them by hash makes the anchor change less often.
    size_cap = min(max(2, window // 8), 2**15)
    starts = np.arange(len(words), dtype=np.int32)
    lows = [starts]
    highs = [starts + window]
    n_candidates = len(words)
    # Reverse sparse table: row j holds the best symbol for the 2**j consecutive windows starting at each word.
    sparse_table = np.zeros((window.bit_length(), len(words)), np.uint64)
    sparse_table[0] = starts
    for hashes, sizes, low, high in _generate_symbols(words, window):
        priority = (
            np.minimum(sizes, size_cap).astype(np.uint64) << _NAME_BITS
            | hashes >> 64 - _NAME_BITS
        )
        priority = priority << _PLACE_BITS | np.arange(
            n_candidates, n_candidates + len(hashes), dtype=np.uint64
        )
        first_window = np.maximum(high - window, 0)
        level = np.frexp(low + 1 - first_window)[1].astype(np.int64) - 1
        for start in (first_window, low + 1 - (1 << level)):
            np.maximum.at(sparse_table.ravel(), level * len(words) + start, priority)
        lows.append(low)
        highs.append(high)
        n_candidates += len(hashes)
    for level in reversed(range(len(sparse_table) - 1)):
        half = 1 << level
        parent_row = sparse_table[level + 1]
        child_row = sparse_table[level]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    anchor_indices = (sparse_table[0] & 2**_PLACE_BITS - 1).view(np.int64)
    return np.concatenate(lows)[anchor_indices], np.concatenate(highs)[anchor_indices]


def _generate_symbols(
    words: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashes, sizes and context bounds of each step's new symbols, until no context fits in a window."""
    edges = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(words, edges, edges[:-1], edges[1:])
    for step in count():
        if not (symbols.high - symbols.low <= window).any():
            return
        symbols, merged = (
            _compress_pairs(symbols, step, window)
            if step % _STEPS_PER_ROUND
            else _compress_runs(symbols, window)
        )
        merged = merged.compress(symbols.high[merged] - symbols.low[merged] <= window)
        yield symbols.names[merged], symbols.edges[merged + 1] - symbols.edges[
            merged
        ], symbols.low[merged], symbols.high[merged]


def _compress_runs(symbols: Symbols, window: int) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. A run's context includes both neighbours, which show that it is maximal."""
    offsets = run_offsets(symbols.names)
    hashes = symbols.names[offsets[:-1]]
    lengths = np.diff(offsets)
    merged = np.flatnonzero(lengths > 1)
    hashes[merged] = combine_hashes(hashes[merged], lengths[merged])
    return (
        _merge_symbols(symbols, hashes, offsets, offsets[:-1] - 1, offsets[1:], window),
        merged,
    )


def _compress_pairs(
    symbols: Symbols, step: int, window: int
) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. Only an unpaired symbol needs extra context: the neighbour it could have paired with."""
    is_left = symbols.names & 1 << step % (64 - _NAME_BITS) != 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    offsets = np.flatnonzero(is_boundary)
    first, last = offsets[:-1], offsets[1:] - 1
    hashes = symbols.names[first]
    merged = np.flatnonzero(first != last)
    hashes[merged] = combine_hashes(hashes[merged], symbols.names[last[merged]])
    return (
        _merge_symbols(
            symbols,
            hashes,
            offsets,
            first - ~is_left[first],
            last + is_left[last],
            window,
        ),
        merged,
    )


def _merge_symbols(
    symbols: Symbols,
    hashes: np.ndarray,
    offsets: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    window: int,
) -> Symbols:
    """Build symbols that depend on input symbols ``first`` to ``last``. Out-of-range contexts never fit a window."""
    low = np.append(symbols.low, np.int32(-window))
    high = np.append(symbols.high, symbols.edges[-1] + window)
    return Symbols(hashes, symbols.edges[offsets], low[first], high[last])
