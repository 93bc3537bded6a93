"""Suffix sorting with hash-based comparisons.

Prefix sums of a polynomial hash allow constant-time substring equality checks. A binary search over the length
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. A merge sort using
this comparison produces the suffix array. Because hashes can collide, the result is verified against the raw
bytes and sorted again with a different hash seed if it is incorrect.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starwright.llm.arrays import concat_ranges

MODULUS = 2**31 - 1


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes ``text[start : start + length]`` within the groups delimited by ``group_offsets``.

    Returns the sorted suffix indices and the LCP array: the number of leading bytes each suffix shares with its
    predecessor in sorted order, or -1 for the first suffix of a group.
    """
    text = np.concatenate([text, np.zeros(lengths.max(initial=0) + 1, np.uint8)])
    non_first_ranks = np.delete(np.arange(len(starts)), group_offsets[:-1])
    for seed in count():
        suffixes = _HashedSuffixes(text, starts, lengths, seed, modulus)
        order = _merge_sort(suffixes, group_offsets)
        previous = order[non_first_ranks - 1]
        current = order[non_first_ranks]
        lcp = suffixes.common_extension(previous, current)
        has_collision = (
            lcp != suffixes.common_bytes(previous, current)
        ) | suffixes.less(current, previous, lcp)
        if not has_collision.any():
            lcp_array = np.full(len(starts), -1)
            lcp_array[non_first_ranks] = lcp
            return order, lcp_array


class _HashedSuffixes:
    """Vectorized pairwise suffix comparisons. ``a`` and ``b`` are arrays of suffix indices."""

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        seed: int,
        modulus: int,
    ):
        self._text = text
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        powers = _get_hash_powers(seed, modulus, max(len(text).bit_length(), 22))
        self._sums = np.zeros(len(text) + 1, np.int64)
        np.multiply(text, powers[: len(text)], out=self._sums[1:], dtype=np.int64)
        if len(text) >= 2**23:  # Shorter texts can't overflow the int64 prefix sums.
            self._sums %= modulus
        np.cumsum(self._sums, out=self._sums)
        self._shifts, self._bases = powers[starts].astype(np.int64), self._sums[starts]

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, using O(log n) hash comparisons."""
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        mismatched = np.flatnonzero(~self._agree(a, b, lcp))
        a = a[mismatched]
        b = b[mismatched]
        low = np.zeros(len(mismatched), np.int64)
        high = lcp[mismatched]
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_match = self._agree(a, b, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatched] = low
        return lcp

    def common_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact LCP lengths by comparing raw bytes, unlike the hash-based ``common_extension``."""
        windows = sliding_window_view(self._text, self._lengths.max(initial=0) + 1)
        mismatches = windows[self._starts[a]] != windows[self._starts[b]]
        mismatches[
            np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])
        ] = True
        return mismatches.argmax(axis=1)

    def less(
        self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray | None = None
    ) -> np.ndarray:
        lcp = self.common_extension(a, b) if lcp is None else lcp
        has_smaller_byte = (
            self._text[self._starts[a] + lcp] < self._text[self._starts[b] + lcp]
        )
        return (lcp < self._lengths[b]) & ((lcp == self._lengths[a]) | has_smaller_byte)

    def _agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        # Each substring hash includes a factor of base**start, so cross-multiply by the other side's factor.
        hash_a, hash_b = (
            (self._sums[self._starts[indices] + length] - self._bases[indices])
            % self._modulus
            for indices in (a, b)
        )
        return (
            hash_a * self._shifts[b] - hash_b * self._shifts[a]
        ) % self._modulus == 0


@lru_cache(maxsize=1)
def _get_hash_powers(seed: int, modulus: int, bits: int) -> np.ndarray:
    base = int(np.random.default_rng(seed).integers(2, modulus))
    powers = np.ones(2**bits, np.int32)
    for num_computed in (2**bit for bit in range(bits)):
        powers[num_computed : 2 * num_computed] = (
            powers[:num_computed] * np.int64(pow(base, num_computed, modulus)) % modulus
        )
    return powers


def _merge_sort(suffixes: _HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Merge sort all groups at once, bottom-up, binary searching the left run for each suffix of the right run."""
    order = np.arange(group_offsets[-1])
    group_sizes = np.diff(group_offsets)
    width = 1
    while width < group_sizes.max(initial=0):
        merge_counts = (group_sizes + width - 1) // (2 * width)
        right_starts = (
            np.repeat(group_offsets[:-1], merge_counts)
            + 2 * width * concat_ranges(0, merge_counts)
            + width
        )
        right_sizes = np.minimum(
            width, np.repeat(group_offsets[1:], merge_counts) - right_starts
        )
        right_sizes *= suffixes.less(
            order[right_starts], order[right_starts - 1]
        )  # Skip runs that are already in order.

        right_indices = concat_ranges(right_starts, right_sizes)
        left_ends = np.repeat(right_starts, right_sizes)
        low, high = left_ends - width, left_ends.copy()
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            is_less = suffixes.less(order[right_indices[active]], order[probe])
            high[active[is_less]], low[active[~is_less]] = (
                probe[is_less],
                probe[~is_less] + 1,
            )

        # A hash collision can make insertion points non-monotonic; the running maximum keeps destinations unique.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + right_indices - left_ends] = True
        order[from_right], order[~from_right] = order[right_indices], np.delete(
            order, right_indices
        )
        width *= 2
    return order
