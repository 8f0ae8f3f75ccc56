"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as bit-planes and searchable in place.

Plane 0 holds the most significant bit of each symbol. Before each subsequent plane, symbols are stably partitioned
by the previous bit, zeros first. Rank therefore maps a symbol's position to the next plane, and select maps it back.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tagtide.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BITS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


def plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks with room for a rank query at ``length``."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8


class BitPlane:
    """A packed bit vector with a cumulative popcount per 512-bit block for constant-time rank queries."""

    def __init__(self, packed: np.ndarray, length: int):
        self._words = packed.view("<u8").reshape(-1, len(_WORD_STARTS))
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words).sum(axis=1)
        )
        self._packed, self.n_zeros = packed, length - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the bits with the given value before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64)]
        n_ones = self._ones_before[blocks] + np.bitwise_count(
            self._words[blocks] & masks
        ).sum(axis=1, dtype=np.int64)
        return np.where(bits, n_ones, positions - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def down(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        return self.rank(bits, positions) + bits * self.n_zeros

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        return self.select(bit, positions - bit * self.n_zeros)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` tokens encoded as indices into ``alphabet``. ``packed`` has one row per plane."""

    length: int
    alphabet: np.ndarray
    packed: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from ``tokens``.

        The alphabet is sorted by descending frequency, so the upper planes are mostly zeros and compress well.
        """
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = token_to_symbol[tokens]
        n_planes = max(len(alphabet) - 1, 0).bit_length()
        packed = np.zeros((n_planes, plane_bytes(len(tokens))), np.uint8)
        for plane, shift in zip(packed, reversed(range(n_planes))):
            bits = (symbols & 1 << shift).astype(bool)
            plane[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            symbols = (
                np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
                if shift
                else None
            )
        return cls(len(tokens), alphabet.astype(np.uint32), packed)

    @cached_property
    def planes(self) -> list[BitPlane]:
        return [BitPlane(plane, self.length) for plane in self.packed]

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition, from last to first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.packed)):
            bits = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            zeros = np.flatnonzero(~bits)
            unsorted = np.empty_like(symbols)
            unsorted[zeros], unsorted[np.flatnonzero(bits)] = (
                symbols[: len(zeros)],
                symbols[len(zeros) :] | 1 << shift,
            )
            symbols = unsorted
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane[positions]
            symbols = symbols << 1 | bits
            positions = plane.down(bits, positions)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``start:end``."""
        return len(
            self._sorted_range(token, start, self.length if end is None else end)
        )

    def occurrences(self, token: int, result_slice: slice = slice(None)) -> np.ndarray:
        """Return the sorted positions of ``token``, optionally restricted to ``result_slice``."""
        match_range = self._sorted_range(token, 0, self.length)[result_slice]
        positions = np.arange(match_range.start, match_range.stop, match_range.step)
        for plane, bit in reversed(self._path(token) or []):
            positions = plane.up(bit, positions)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]] | None:
        """Return the token's ``(plane, bit)`` pairs, or None if it is not in the alphabet."""
        symbols = np.flatnonzero(self.alphabet == token).tolist()
        shifts = reversed(range(len(self.planes)))
        return (
            [
                (plane, symbols[0] >> shift & 1)
                for plane, shift in zip(self.planes, shifts)
            ]
            if symbols
            else None
        )

    def _sorted_range(self, token: int, start: int, end: int) -> range:
        """Map the token's occurrences in ``start:end`` to their contiguous range after the last plane."""
        path = self._path(token)
        bounds = np.array([start, end])
        if path is None:
            return range(0)
        for plane, bit in path:
            bounds = plane.down(bit, bounds)
        return range(*bounds)
