"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each element is hashed to a deterministic, uniformly distributed set of points ("darts") in the (weight, rank)
plane. A dart hits a set if its weight is below the element's weight in that set. Each dart maps to one
signature coordinate, which keeps the hit with the lowest rank. The probability that two sets agree in a
coordinate then equals their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    splitmix64_mix,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    hash_spans,
)

_CHUNK_SIZE = 1 << 15

# Lookup table from a 16-bit hash to the Poisson-distributed number of darts in a unit-area cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """A batch of non-empty sets, each with distinct elements in ascending order and positive weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[number], self.offsets[number + 1])
        return self.elements[span], self.weights[span]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @cached_property
    def totals(self) -> np.ndarray:
        return self.sums(self.weights)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element ``values`` within each set."""
        return np.add.reduceat(values, self.offsets[:-1])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Hash each text's shingles of ``shingle_size`` words, weighting them by their frequency in that text.

    Texts are lowercased and split on ASCII whitespace. A text with fewer words produces a single shingle.
    """
    data, text_offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.insert(data, text_offsets, ord(" "))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    # Each word is hashed with its trailing delimiter, so normalize all whitespace to spaces.
    data[is_whitespace] = ord(" ")
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    word_counts = np.diff(
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    )

    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    positions = concat_ranges(padded_offsets[:-1], word_counts)
    for chunk in chunk_slices(len(positions), _CHUNK_SIZE):
        start, end = starts[chunk][0], ends[chunk][-1] + 1
        word_hashes[positions[chunk]] = splitmix64_mix(
            hash_spans(data[start:end], starts[chunk] - start, ends[chunk] + 1 - start)
        )
    ngram_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]

    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    shingles = splitmix64_mix(
        ngram_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_boundary = np.append(True, np.append(shingles[1:] != shingles[:-1], True))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return WeightedSets(
        shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a signature of ``num_hashes`` dart fingerprints for each set.

    About num_hashes * ln(num_hashes) darts are needed to fill every coordinate, regardless of set size. Sets
    that still have an empty coordinate are retried with a higher rank limit.
    """
    signatures = np.zeros(len(sets) * num_hashes, np.uint64)
    min_ranks = np.full(len(sets) * num_hashes, np.inf)
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / sets.totals
    while rank_limits.any():
        dart_batches = (
            _generate_darts(sets, chunk, rank_limits)
            for chunk in chunk_slices(len(sets.elements), _CHUNK_SIZE)
        )
        for set_ids, fingerprints, ranks in chain.from_iterable(dart_batches):
            slots = set_ids * num_hashes + (
                ((fingerprints & 0xFFFF) * num_hashes) >> 16
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_idx]] = fingerprints[min_idx]
        rank_limits *= 1.5 * np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    sets: WeightedSets, chunk: slice, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield set indices, fingerprints and ranks of the darts that hit ``chunk``'s elements below their set's rank limit.

    Both axes are divided into regions that double in size, and each region into unit-area cells. The cell shape
    keeps the number of visited cells small for both high-weight and low-weight sets.
    """
    elements = sets.elements[chunk]
    weights = sets.weights[chunk]
    set_ids = sets.owners[chunk]
    for weight_level in range(math.ceil(weights.max()).bit_length()):
        remaining = np.flatnonzero(weights > 2**weight_level - 1)
        elements = elements[remaining]
        weights = weights[remaining]
        set_ids = set_ids[remaining]
        element_limits = rank_limits[set_ids]
        for rank_level in range(math.ceil(element_limits.max()).bit_length()):
            members = np.flatnonzero(element_limits > 2**rank_level - 1)
            # Each element's extent within this region, measured in cells.
            cell_height = 2.0 ** (rank_level - weight_level)
            weight_extent = (weights[members] - (2**weight_level - 1)) * cell_height
            rank_extent = (element_limits[members] - (2**rank_level - 1)) / cell_height
            num_columns = np.minimum(np.ceil(weight_extent), 2**rank_level).astype(
                np.int64
            )
            num_rows = np.minimum(np.ceil(rank_extent), 2**weight_level).astype(
                np.int64
            )

            member_idx = np.repeat(np.arange(len(members)), num_columns * num_rows)
            column, row = np.divmod(
                concat_ranges(0, num_columns * num_rows), num_rows[member_idx]
            )
            cell_keys = (
                column << 36 | row << 12 | (weight_level << 6 | rank_level)
            ).view(np.uint64)
            cell_hashes = splitmix64_mix(
                elements[members][member_idx] + cell_keys * GOLDEN_RATIO_64
            )

            dart_counts = _POISSON_DART_COUNTS.take((cell_hashes >> 48).view(np.int64))
            cell_idx = np.repeat(np.arange(len(cell_hashes)), dart_counts)
            dart_seq = (
                np.arange(1, len(cell_idx) + 1)
                - lengths_to_offsets(dart_counts)[cell_idx]
            )
            fingerprints = splitmix64_mix(
                cell_hashes[cell_idx] + dart_seq.view(np.uint64) * GOLDEN_RATIO_64
            )
            member_idx = member_idx[cell_idx]
            # A fingerprint's upper 32 bits give its rank, the next 16 its weight, and the last 16 its coordinate.
            rank_pos = row[cell_idx] + (fingerprints >> 32).view(np.int64) * 2.0**-32
            weight_pos = (
                column[cell_idx]
                + (fingerprints >> 16 & 0xFFFF).view(np.int64) * 2.0**-16
            )
            hits = np.flatnonzero(
                (rank_pos < rank_extent[member_idx])
                & (weight_pos < weight_extent[member_idx])
            )
            ranks = 2**rank_level - 1 + cell_height * rank_pos[hits]
            yield set_ids[members][member_idx[hits]], fingerprints[hits], ranks
