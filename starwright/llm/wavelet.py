"""Wavelet matrix (Information Systems 47, 2015): an integer sequence stored as searchable bit planes.

The first plane holds the most significant bit of every value. Before each subsequent plane, the values are
stably partitioned so that those with a 0 in the previous plane come first. Rank maps a position in one plane
to the same value's position in the next, and select is the inverse mapping.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from starwright.llm.arrays import lengths_to_offsets

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


def plane_bytes(length: int) -> int:
    """Return the byte size of a ``length``-bit plane, padded to whole blocks so that position ``length`` is valid."""
    return (length // BLOCK_BITS + 1) * BLOCK_BITS // 8


class BitPlane:
    """Packed bit vector that supports rank and select using one cumulative popcount per block."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed
        self._blocks = packed.view("<u8").reshape(-1, BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def ones(self) -> int:
        return int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(self._blocks[block] << (64 - prefix_bits))
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word_index, rank_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        selected_words = np.take_along_axis(words, word_index[:, None], axis=1)
        bit_index, _ = _locate_ranks(
            np.unpackbits(selected_words.view(np.uint8), axis=1, bitorder="little"),
            rank_in_word,
        )
        return BLOCK_BITS * block + 64 * word_index + bit_index


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the column containing the given rank and the rank within that column."""
    is_before_target = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_target.sum(axis=1), ranks - (counts * is_before_target).sum(
        axis=1, dtype=np.int64
    )


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, length: int):
        """``planes`` has one row of packed bits per bit of the values, most significant first."""
        self.planes = [BitPlane(packed) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = np.zeros((max_value.bit_length(), plane_bytes(len(values))), np.uint8)
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = (values & (1 << shift)) != 0
            plane[: (len(values) + 7) // 8] = np.packbits(bits, bitorder="little")
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each stable partition, starting from the last plane."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(
                plane.packed, count=self.length, bitorder="little"
            ).view(bool)
            partitioned = values
            values = np.empty_like(values)
            num_zeros = self.length - plane.ones
            values[np.flatnonzero(~bits)] = partitioned[:num_zeros]
            values[np.flatnonzero(bits)] = partitioned[num_zeros:] | (1 << shift)
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each lookup costs one rank query per plane."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            values = 2 * values + bits
            positions = self._descend(plane, positions, bits)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in the range ``[start, end)``."""
        lo, hi = self._interval(value, start, self.length if end is None else end)
        return hi - lo

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``value`` with the given zero-based ``ranks``."""
        positions = self._interval(value, 0, self.length)[0] + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = (value >> shift) & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def _interval(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Map the occurrences of ``value`` in ``[start, end)`` to their contiguous range after the last partition."""
        if not 0 <= value < 2 ** len(self.planes):
            return 0, 0
        positions = np.array([start, end])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            positions = self._descend(plane, positions, (value >> shift) & 1)
        return int(positions[0]), int(positions[1])

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.length - plane.ones + ones_before, positions - ones_before
        )
