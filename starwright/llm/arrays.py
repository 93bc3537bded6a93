"""NumPy and Arrow helpers for work inside tasks. Ragged data is one flat array with ``offsets`` into it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 over the golden ratio: an odd multiplier whose multiples spread evenly.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive stretches starts, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start with its length, one after another."""
    offsets = lengths_to_offsets(lengths)
    places = np.repeat(starts - offsets[:-1], lengths)
    places += np.arange(offsets[-1])
    return places


def chunk_slices(length: int, size: int) -> Iterator[slice]:
    """Slices that cover ``length`` items. Working on these keeps temporary arrays small however long a text is."""
    return (slice(first, min(first + size, length)) for first in range(0, length, size))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes, which doesn't depend on where the span lies."""
    bits = max(len(data).bit_length(), 20)
    powers, inverses = _get_hash_powers(bits)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


@lru_cache(maxsize=1)
def _get_hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(2**bits, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow array of strings or binaries without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array with the bytes of each stretch of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that, apart from its last row, none has more than ``size`` bytes in ``column``."""
    for batch in batches:
        # Each row counts for a little, so that empty ones can't pile up.
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 256)[
            :-1
        ]
        for first, end in pairwise(run_offsets(starts // size)):
            yield batch.slice(first, end - first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches to about ``rows`` rows each, never parting neighbours that have the same ``key``."""
    held, held_rows = [], 0
    for batch in filter(len, batches):
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group and held_rows + last_group >= rows:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
            held_rows = 0
            batch = batch.slice(last_group)
        held.append(batch)
        held_rows += len(batch)
    if held:
        yield pa.concat_batches(held)
