"""Encode whole texts with a tokenizer file of the ``tokenizers`` library, inside tasks."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starwright.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    splitmix64_mix,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)

# Columns of token ids hold them as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20

_WORDS_PER_CALL = 64
_WORDS_PER_LOOKUP = 24_000
# The characters up to this one are control characters, the space and punctuation.
_END_MARKER = "/"
# A slot of the word cache, as sixteen 32-bit fields: six for the word, one for its number of ids, nine for ids.
_KEY_BYTES, _COUNT_FIELD, _SLOT_IDS = 24, 6, 9
# For each size of word, what fills the rest of its key: a byte that UTF-8 never has.
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file. It travels with the tasks, so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer, set to encode whole texts on the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts and their offsets, with no special token added."""
    ids = [
        encoding.ids
        for first in range(0, len(texts), 64)
        for encoding in tokenizer.encode_batch_fast(
            texts[first : first + 64], add_special_tokens=False
        )
    ]
    offsets = lengths_to_offsets([len(own) for own in ids])
    return np.fromiter(chain.from_iterable(ids), ID_TYPE, offsets[-1]), offsets


def encode_documents(
    definition: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and their offsets."""
    encoder = _get_word_encoder(definition)
    ids, offsets = (
        encoder.encode(texts)
        if encoder
        else encode_texts(load_tokenizer(definition), texts.to_pylist())
    )
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> WordEncoder | None:
    """A worker's word-by-word encoder, if the tokenizer is of a kind for which that gives the same ids."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    rewritten = (
        parts["normalizer"]
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    )
    cuttable = any(
        min(own["content"]) <= _END_MARKER or own["lstrip"] or own["rstrip"]
        for own in parts["added_tokens"]
    )
    return (
        WordEncoder(load_tokenizer(definition))
        if plain and not rewritten and not cuttable
        else None
    )


class WordEncoder:
    """Byte-level BPE that asks the tokenizer only about words it hasn't met lately, which is several times faster.

    No token reaches from a visible character into a space or line break, nor from a letter into punctuation.
    A text can be cut into words there, and its ids are those of its words. They are cached in a table of
    fixed size, in which a word has one slot of 64 bytes: its bytes, its number of ids, and the ids.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = 20):
        self._tokenizer = tokenizer
        self._slot_bits = slot_bits
        self._slots = np.zeros((2**slot_bits, 8), np.uint64)

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(piece) for piece in vocabulary
        ]
        for number, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[number] = len(token.content.encode())

        # Whether a character that ends in these two bytes is surely not white space.
        self._visible = np.ones((256, 256), bool)
        self._visible[:, : ord(" ") + 1] = False
        for blank in filter(str.isspace, map(chr, range(0x80, 0x3001))):
            self._visible[tuple(blank.encode()[-2:])] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their offsets."""
        data, text_offsets = get_bytes_and_offsets(texts)
        cuts = self._word_ends(data)
        cuts[text_offsets] = True
        word_offsets = np.flatnonzero(cuts)
        ids = [np.empty(0, ID_TYPE)]
        counts = np.empty(len(word_offsets) - 1, np.int64)
        for some in chunk_slices(len(counts), _WORDS_PER_LOOKUP):
            offsets = word_offsets[some.start : some.stop + 1]
            found, counts[some] = self._look_up(
                data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            ids.append(found)
        return (
            np.concatenate(ids),
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has. Those that the cache lacks are encoded and cached."""
        sizes = np.minimum(np.diff(word_offsets), _KEY_BYTES)
        stretches = np.ndarray(
            len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=(1,)
        )
        keys = stretches[word_offsets[:-1]].view(np.uint64).reshape(
            -1, 3
        ) | _KEY_PADDING_MASKS.take(sizes, axis=0)
        hashes = splitmix64_mix(
            (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64 + keys[:, 0]
        )
        places = (hashes >> (64 - self._slot_bits)).view(np.int64)
        slots = self._slots.take(places, axis=0)
        differ = (
            (slots[:, 0] ^ keys[:, 0])
            | (slots[:, 1] ^ keys[:, 1])
            | (slots[:, 2] ^ keys[:, 2])
        )
        missed = np.flatnonzero((differ != 0) | (sizes == _KEY_BYTES))

        unknown = to_binary_array(data, word_offsets).take(missed).dictionary_encode()
        new_ids, new_offsets = self._encode_words(unknown.dictionary)
        fields = slots.view(ID_TYPE)
        numbers = unknown.indices.to_numpy()
        pool = np.concatenate([fields.ravel(), new_ids])
        starts = np.arange(_COUNT_FIELD + 1, fields.size, 16)
        counts = fields[:, _COUNT_FIELD].astype(np.int64)
        starts[missed], counts[missed] = (
            fields.size + new_offsets[numbers],
            np.diff(new_offsets)[numbers],
        )

        new = missed[(sizes[missed] < _KEY_BYTES) & (counts[missed] <= _SLOT_IDS)]
        cached = pool.take(starts[new, None] + np.arange(_SLOT_IDS), mode="clip")
        filled = np.hstack(
            [keys[new].view(ID_TYPE), counts[new, None].astype(ID_TYPE), cached]
        )
        self._slots.view("V64")[places[new]] = filled.view("V64")
        return pool.take(concat_ranges(starts, counts)), counts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words that can't affect each other go to the tokenizer as one text; byte counts part their ids again."""
        data, offsets = get_bytes_and_offsets(words)
        apart = ~self._word_ends(data)[offsets]
        apart[::_WORDS_PER_CALL] = True
        texts = to_binary_array(data, offsets[apart]).cast(pa.large_string())
        ids, _ = encode_texts(self._tokenizer, texts.to_pylist())
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        marks = np.flatnonzero(data[1:] <= ord(_END_MARKER)) + 1
        mark, before = data[marks], data[marks - 1]
        after_letter = (before | 0x20) - np.uint8(ord("a")) < 26
        blank = (mark == ord(" ")) | (mark == ord("\n"))
        ends = np.zeros(len(data) + 1, bool)
        ends[marks] = after_letter | blank & self._visible[data[marks - 2], before]
        return ends
