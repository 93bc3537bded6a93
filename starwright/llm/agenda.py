"""Byte-pair encoding (BPE) merges, driven by a priority queue of adjacent symbol pairs.

Each word starts as a sequence of characters. The queue holds every adjacent pair that forms a vocabulary piece.
The highest-scoring pair (leftmost on ties) is merged into one symbol, and the new pairs with its two neighbours
are enqueued. Merging stops when the queue is empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np

from starwright.llm.arrays import GOLDEN_RATIO_64, chunk_slices

# A symbol is either a piece id or one of these sentinels.
UNKNOWN, MERGED = -1, -2

_SHORT_WORD_LENGTH = 48
_SYMBOLS_PER_CHUNK = 1 << 16
# A merge entry packs the piece's score rank into the high bits and its id into the low bits.
_ID_BITS = 32
_NO_PAIR = np.iinfo(np.int64).max


class BpeMergeTable:
    """Lookup table of the symbol pairs that merge into one of ``pieces`` (text to id), ranked by ``scores``."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]) -> None:
        if not all(char in pieces for char in set("".join(pieces))):
            raise ValueError("every character of a piece must be a piece itself")
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        self._characters = np.full(max(char_ids, default=0) + 2, UNKNOWN, np.int32)
        self._characters[list(char_ids)] = list(char_ids.values())

        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self._pairs = {
            (pieces[piece[:split]], pieces[piece[split:]]): (ranks[piece_id], piece_id)
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        # Also store the pairs in an open-addressing hash table, for vectorized lookups with NumPy.
        self._bits = (8 * len(self._pairs) + 1).bit_length()
        self._keys, self._entries = np.full(
            (2, 2**self._bits + len(self._pairs)), _NO_PAIR
        )
        keys, slots = self._place(
            *np.array(list(self._pairs), np.int32).reshape(-1, 2).T
        )
        for key, slot, (rank, piece_id) in zip(
            keys.tolist(), slots.tolist(), self._pairs.values()
        ):
            while self._keys[slot] != _NO_PAIR:
                slot += 1
            self._keys[slot], self._entries[slot] = key, rank << _ID_BITS | piece_id

    def apply(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge all words and return, per character, the id of the piece starting there, ``MERGED`` or ``UNKNOWN``."""
        symbols = self._characters.take(code_points, mode="clip")
        lengths = np.diff(offsets)
        for length in np.unique(
            lengths[(lengths > 1) & (lengths <= _SHORT_WORD_LENGTH)]
        ).tolist():
            starts = offsets[:-1][lengths == length]
            for chunk in chunk_slices(len(starts), _SYMBOLS_PER_CHUNK // length):
                positions = starts[chunk, None] + np.arange(length)
                symbols[positions] = self.merge_in_step(symbols[positions])
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span] = self.merge_by_heap(symbols[span].tolist())
        return symbols

    def merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge a single word of any length using a heap. Stale entries are skipped when popped."""
        length, heap = len(symbols), []
        symbols, prev_pos, next_pos = (
            [*symbols, MERGED],
            list(range(-1, length)),
            [*range(1, length + 1), 0],
        )

        def enqueue_pair(left: int) -> None:
            pair = symbols[left], symbols[next_pos[left]]
            if entry := self._pairs.get(pair):
                heappush(heap, (entry[0], left, pair, entry[1]))

        for left in range(length - 1):
            enqueue_pair(left)
        while heap:
            _, left, pair, merged_id = heappop(heap)
            right = next_pos[left]
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = merged_id, MERGED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)
        return symbols[:length]

    def merge_in_step(self, words: np.ndarray) -> np.ndarray:
        """Merge short, equal-length words in a vectorized batch. Each queue is a row of ranks indexed by left position."""
        width = words.shape[1] + 2
        symbols = np.pad(words, ((0, 0), (1, 1)), constant_values=MERGED).ravel()
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        ranks, merged_ids = np.full((2, len(symbols)), _NO_PAIR >> _ID_BITS, np.int32)

        def enqueue_pairs(left: np.ndarray) -> None:
            entries = self._look_up(symbols[left], symbols[next_pos[left]])
            ranks[left], merged_ids[left] = entries >> _ID_BITS, entries.astype(
                np.int32
            )

        active_words = np.arange(len(words))
        enqueue_pairs((active_words[:, None] * width + np.arange(1, width - 2)).ravel())
        while len(active_words):
            left = active_words * width + ranks.reshape(-1, width)[active_words].argmin(
                axis=1
            )
            has_pair = ranks[left] != _NO_PAIR >> _ID_BITS
            active_words, left = active_words[has_pair], left[has_pair]
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = (
                merged_ids[left],
                MERGED,
                _NO_PAIR >> _ID_BITS,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            enqueue_pairs(np.concatenate([prev_pos[left], left]))
        return symbols.reshape(-1, width)[:, 1:-1]

    def _place(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << _ID_BITS) + right
        return keys, (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._place(left, right)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != _NO_PAIR))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != _NO_PAIR)
            ]
        return self._entries[slots]
