"""Shuffle-free encoding and decoding for SentencePiece BPE models, using Arrow batches.

Normalized text is split into words between any two bytes that no piece can span. Merges never cross these
boundaries, so a text's token ids are the concatenation of its words' ids. BPE merges are applied once per
distinct word in a batch, using ``BpeMergeTable``.

When ``check`` is enabled, every encoded word and decoded id list is validated against the sentencepiece
library, and the task fails on the first mismatch.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starwright.llm.agenda import MERGED, UNKNOWN
from starwright.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
)
from starwright.llm.inputs import quoted_col, prepare_texts
from starwright.llm.piece_model import SentencePieceModel, byte_pairs, load_model
from starwright.llm.runtime import Batches, map_batches

_BATCH_BYTES = 4 << 20
_BATCH_IDS = 1 << 18
# Each invalid UTF-8 byte decodes to one replacement character.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's output."""


def encode(
    docs: DataFrame,
    model_path: str,
    check: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and ``ids``, without sampling or BOS/EOS tokens.

    Null or empty text produces no ids, and text is never truncated. When pairs have equal scores, the leftmost
    merges first. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    An empty input returns an empty DataFrame.
    """
    texts = prepare_texts(docs, id_column, text_column)
    return map_batches(
        texts,
        _encode_texts,
        "doc_id bigint, ids array<int>",
        content=_read_model_bytes(model_path),
        check=check,
    )


def decode(
    encoded_df: DataFrame,
    model_path: str,
    check: bool = True,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` text. Rows are decoded independently of ``doc_id``.

    Null and out-of-vocabulary token ids are skipped. A null or empty list decodes to an empty string.
    """
    ids_df = encoded_df.select(
        quoted_col(id_column).cast("bigint"), quoted_col(ids_column).cast("array<int>")
    ).toDF("doc_id", "ids")
    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_batches(
        ids_df,
        _decode_lists,
        schema,
        content=_read_model_bytes(model_path),
        check=check,
    )


def round_trip(
    docs: DataFrame,
    model_path: str,
    check: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and then decode in a single UDF, so each core needs one Python worker instead of two."""
    texts = prepare_texts(docs, id_column, text_column)
    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_batches(
        texts,
        _encode_and_decode,
        schema,
        content=_read_model_bytes(model_path),
        check=check,
    )


def encode_batch(
    model: SentencePieceModel, texts: list[str], check: bool = True
) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    data, text_offsets = get_bytes_and_offsets(
        pa.array(map(model.library.normalize, texts), pa.large_string())
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.inseparable[byte_pairs(data)]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    unique_word_tokens = _encode_words(model, words.dictionary)
    if check:
        unique_words = (
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        _check_ids(
            unique_word_tokens,
            model.word_library.encode(unique_words, num_threads=1),
            unique_words,
        )
    word_tokens = unique_word_tokens.take(words.indices)
    offsets = word_tokens.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets)
    ]
    return _build_id_lists(model, word_tokens.values.to_numpy(), offsets)


def decode_batch(
    model: SentencePieceModel, id_lists: pa.ListArray, check: bool = True
) -> list[str]:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids, offsets = _drop_masked_ids(ids, offsets, (ids < 0) | (ids >= len(model)))

    # Tokens up to and including a text's first ``model.opens`` token omit the leading space added by normalization.
    opening_positions = np.flatnonzero(np.append(model.opens[ids], True))
    prefix_ends = np.minimum(
        opening_positions[np.searchsorted(opening_positions, offsets[:-1])] + 1,
        offsets[1:],
    )
    surface_indices = ids.copy()
    surface_indices[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(
        model
    )
    surfaces = pa.LargeListArray.from_arrays(
        offsets, model.surfaces.take(surface_indices)
    )
    texts = list(
        map(
            _decode_utf8,
            pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist(),
        )
    )

    # A control token decodes to nothing, but the bytes on either side of it must not combine into one character.
    for row in np.unique(
        np.searchsorted(offsets, np.flatnonzero(model.is_control[ids]), "right") - 1
    ):
        texts[row] = "".join(
            _decode_utf8(b"".join(run))
            for _, run in groupby(surfaces[row].as_py(), bool)
        )
    if check:
        for text, (start, end) in zip(texts, pairwise(offsets.tolist())):
            if text != model.library.decode(ids[start:end].tolist()):
                raise LibraryMismatchError(
                    f"the library decodes another text than the one starting {text[:80]!r}"
                )
    return texts


def _read_model_bytes(model_path: str) -> bytes:
    """Read and validate a model file. Its bytes are serialized with the tasks, so executors don't need the file."""
    content = Path(model_path).read_bytes()
    load_model(content)
    return content


def _encode_texts(batches: Batches, content: bytes, check: bool) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        ids = encode_batch(load_model(content), batch["text"].to_pylist(), check)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_lists(batches: Batches, content: bytes, check: bool) -> Batches:
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["ids"].offsets.to_numpy()[:-1] // _BATCH_IDS)
        ):
            chunk = batch[start:end]
            texts = decode_batch(load_model(content), chunk["ids"], check)
            yield chunk.append_column("decoded", pa.array(texts, pa.string()))


def _encode_and_decode(batches: Batches, content: bytes, check: bool) -> Batches:
    return _decode_lists(_encode_texts(batches, content, check), content, check)


def _encode_words(model: SentencePieceModel, words: pa.Array) -> pa.ListArray:
    """Encode each word. Out-of-vocabulary characters use byte fallback if available, or else the unknown token."""
    data, offsets = get_bytes_and_offsets(words)
    char_offsets = np.flatnonzero(data >> 6 != 0b10)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    symbols = model.merges.apply(code_points, np.searchsorted(char_offsets, offsets))

    ids = np.full(len(data), MERGED, np.int32)
    is_unknown = symbols == UNKNOWN
    ids[char_offsets] = symbols
    unknown_positions = concat_ranges(
        char_offsets[is_unknown], np.diff(char_offsets, append=len(data))[is_unknown]
    )
    ids[unknown_positions] = (
        model.library.unk_id()
        if model.byte_ids is None
        else model.byte_ids[data[unknown_positions]]
    )
    return _build_id_lists(model, *_drop_masked_ids(ids, offsets, ids == MERGED))


def _build_id_lists(
    model: SentencePieceModel, ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of token ids, collapsing consecutive unknown tokens within each list into one."""
    is_unknown = ids == model.library.unk_id()
    is_repeated = np.append(is_unknown, False) & np.append(False, is_unknown)
    is_repeated[offsets] = False
    ids, offsets = _drop_masked_ids(ids, offsets, is_repeated[:-1])
    return pa.ListArray.from_arrays(offsets, ids)


def _drop_masked_ids(
    ids: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ids[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _check_ids(
    actual: pa.ListArray, expected: Sequence[list[int]], words: Sequence[str]
) -> None:
    flat_expected = np.fromiter(chain.from_iterable(expected), np.int32)
    if not actual.equals(
        pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, expected))), flat_expected
        )
    ):
        word = next(
            word
            for word, actual_ids, expected_ids in zip(
                words, actual.to_pylist(), expected
            )
            if actual_ids != expected_ids
        )
        raise LibraryMismatchError(f"the library gives other ids for {word[:80]!r}")


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )
