"""Document-level text statistics, computed per batch with Arrow and NumPy kernels.

Words are split on ASCII whitespace. Lines are split on line feeds and carriage returns, trimmed, and ignored
if empty. Words and lines are compared bytewise using per-batch dictionary encoding.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starwright.llm.arrays import (
    get_bytes_and_offsets,
    chunk_slices,
    run_offsets,
    split_batches_by_bytes,
)
from starwright.workers import ship_package_to_executors

# Each category yields one statistic: the fraction of a text's bytes that belong to it.
_BYTE_CATEGORIES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_WORD_AND_LINE_STATISTICS = (
    "log_words",
    "word_length",
    "distinct_words",
    "doubled_words",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)
STATISTIC_NAMES = (*_BYTE_CATEGORIES, *_WORD_AND_LINE_STATISTICS)

# Terminal punctuation that makes a line count toward ``finished_lines``.
_LINE_ENDINGS = b'.?"'

_BYTE_CATEGORY_MATRIX = np.array(
    [
        [byte in category for category in _BYTE_CATEGORIES.values()]
        for byte in range(256)
    ],
    np.int64,
)
_BYTES_PER_CHUNK = 1 << 18


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return an array column of statistics in ``STATISTIC_NAMES`` order. ``text`` must not be null."""
    ship_package_to_executors(spark)

    @arrow_udf("array<double>")
    def measure_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_CHUNK
        )
        values = np.concatenate(
            [
                np.empty(0),
                *(compute_statistics(batch["text"]).ravel() for batch in batches),
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(STATISTIC_NAMES)), values
        )

    # Mark the UDF nondeterministic so the optimizer can't inline it into a filter on the score and evaluate it twice.
    return measure_texts.asNondeterministic()(text.cast("binary"))


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, in ``STATISTIC_NAMES`` order.

    Texts need not be valid UTF-8. All values are finite, and are 0 for an empty text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    byte_lengths = np.diff(offsets)
    strings = texts.cast(pa.large_binary()).view(pa.large_string())

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def count_distinct_per_text(codes: np.ndarray) -> np.ndarray:
        sorted_codes = np.sort(codes)
        return count_per_text(sorted_codes[run_offsets(sorted_codes)[:-1]] >> 32)

    parts = pc.ascii_split_whitespace(strings)
    _, word_text_indices, word_codes = _dictionary_encode_parts(
        parts.flatten(), parts.value_parent_indices()
    )
    parts = pc.split_pattern(pc.replace_substring(strings, "\r", "\n"), "\n")
    lines, line_text_indices, line_codes = _dictionary_encode_parts(
        pc.ascii_trim_whitespace(parts.flatten()), parts.value_parent_indices()
    )
    line_data, line_offsets = get_bytes_and_offsets(lines)
    has_terminal_punctuation = np.isin(
        line_data[line_offsets[1:] - 1], list(_LINE_ENDINGS)
    )

    word_counts = count_per_text(word_text_indices)
    word_denominator = np.maximum(word_counts, 1)
    line_denominator = np.maximum(count_per_text(line_text_indices), 1)
    return np.column_stack(
        [
            _count_byte_categories(data, offsets)
            / np.maximum(byte_lengths, 1)[:, None],
            np.log1p(word_counts),
            byte_lengths / word_denominator,
            count_distinct_per_text(word_codes) / word_denominator,
            count_per_text(word_text_indices[1:][np.diff(word_codes) == 0])
            / word_denominator,
            word_counts / line_denominator,
            count_distinct_per_text(line_codes) / line_denominator,
            count_per_text(line_text_indices[has_terminal_punctuation])
            / line_denominator,
        ]
    )


def _dictionary_encode_parts(
    parts: pa.Array, text_indices: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the non-empty parts, their text indices, and codes that identify each distinct (text, part) pair."""
    is_non_empty = pc.greater(pc.binary_length(parts), 0)
    parts = parts.filter(is_non_empty)
    text_indices = text_indices.filter(is_non_empty).to_numpy()
    return (
        parts,
        text_indices,
        text_indices << 32 | parts.dictionary_encode().indices.to_numpy(),
    )


def _count_byte_categories(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the bytes in each category for each text."""
    counts = np.zeros((len(offsets) - 1) * 256, np.int64)
    for chunk in chunk_slices(len(data), _BYTES_PER_CHUNK):
        histogram_offsets = np.repeat(
            np.arange(0, len(counts), 256),
            np.diff(offsets.clip(chunk.start, chunk.stop)),
        )
        counts += np.bincount(histogram_offsets + data[chunk], minlength=len(counts))
    return counts.reshape(-1, 256) @ _BYTE_CATEGORY_MATRIX
