"""Exact substring deduplication using a sparse suffix array over the whole corpus.

A window is a substring of ``min_bytes`` bytes. Its anchor is the position of its minimizer (the k-gram with the
smallest hash), so equal windows have equal anchors at the same offset. Consecutive windows that share an anchor
form a fragment. Only the suffixes at anchors need sorting, about one in 35, and the minimizers partition
the suffix array into buckets that Spark distributes across the cluster:

1. Count the minimizers. One that occurs only once has no duplicate windows, so its text is not shuffled to a bucket.
2. In each bucket, sort the suffixes that start at the anchors and the reversed prefixes that end there. Two
   windows are equal if the common prefix and common suffix around their anchors are long enough.
3. Skewed buckets are joined with their counts, salted into slices and sorted per slice. First occurrences within a
   slice are grouped into blocks of consecutive windows, and identical blocks are deduplicated to the earliest. The
   remaining blocks are sorted again, bucketed by their core: the bytes shared by all windows of a full block. Only
   blocks whose core is also a hot key are exploded into individual windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    decode,
    encode,
    expr,
    greatest,
    is_valid_utf8,
    lit,
    regexp_replace,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starwright.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    hash_spans,
    rebatch_by_key,
)
from starwright.llm.inputs import prepare_texts
from starwright.llm.runtime import (
    Batches,
    Materializer,
    map_batches,
    salt,
    store,
    workspace,
)
from starwright.llm.salting import salted_join
from starwright.llm.suffixes import sort_suffixes
from starwright.operators.sieve import split_by_candidate_ids

MIN_BYTES = 100
FRAGMENTS_PER_SLICE = 512

_WINDOWS_PER_CHUNK = 1 << 15
_FRAGMENTS_PER_BATCH = 12_000
_BATCH_BYTES = 1 << 21
_WINDOWS_PER_BLOCK = 8
# Sentinel anchor offset for a periodic fragment, which only repeats the text immediately before it.
_PERIODIC_MARKER = -1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    slice_fragments: int = FRAGMENTS_PER_SLICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document, including overlaps.
    Substrings never cross document boundaries and are matched against the original input. Returns one row per
    document (doc_id, n_bytes, spans, pieces): the maximal removed spans as (start, end) byte offsets, and the
    remaining bytes around them. A span boundary can split a multi-byte character; use ``concat_remaining_text``
    to build valid text from the pieces.

    Null or empty texts have zero bytes, texts shorter than ``min_bytes`` are unchanged, and long texts are never
    truncated. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. Empty input produces an empty result.
    """
    texts = prepare_texts(docs, id_column, text_column)
    with workspace(docs.sparkSession) as stage:
        fragments = _find_shared_fragments(texts, min_bytes, slice_fragments, stage)
        periodic_spans = fragments.where(col("anchor") == _PERIODIC_MARKER).select(
            "doc_id", "start", "end"
        )
        first_pass = stage(
            _find_duplicate_spans(
                fragments.where(col("anchor") != _PERIODIC_MARKER), min_bytes
            )
        )
        resolved = stage(
            _resolve_identical_spans(first_pass.where("undecided IS NOT NULL"))
        )
        second_pass = _find_duplicate_spans(
            _reanchor_blocks_by_core(
                resolved.where("undecided IS NOT NULL"), min_bytes, slice_fragments
            ),
            min_bytes,
        )
        duplicate_spans = (
            first_pass.union(resolved).where("undecided IS NULL").union(second_pass)
        )
        spans_to_remove = duplicate_spans.select(*periodic_spans.columns).union(
            periodic_spans
        )
        spans = store(_group_by_document(spans_to_remove, "start", "end"))
    return map_batches(
        texts.join(spans, "doc_id", "left"),
        _cut_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, pieces array<binary>",
    )


def concat_remaining_bytes(pieces: Column | str) -> Column:
    """Concatenate the pieces returned by ``remove_duplicate_substrings`` into one binary value."""
    return array_join(transform(pieces, lambda piece: piece.cast("string")), "").cast(
        "binary"
    )


def concat_remaining_text(pieces: Column | str) -> Column:
    """Concatenate the pieces into a string, dropping partial UTF-8 characters at their boundaries."""

    def trim_partial_chars(piece: Column) -> Column:
        # Latin-1 maps each byte to one character. Match leading continuation bytes or an incomplete trailing sequence.
        partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
        trimmed = encode(
            regexp_replace(decode(piece, "ISO-8859-1"), partial_char_pattern, ""),
            "ISO-8859-1",
        )
        return when(is_valid_utf8(piece.cast("string")), piece).otherwise(trimmed)

    return concat_remaining_bytes(transform(pieces, trim_partial_chars)).cast("string")


def _group_by_document(df: DataFrame, *fields: str) -> DataFrame:
    """Collect ``fields`` into a ``parts`` array per document. Its length is bounded by the document's byte count."""
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct(*fields)).alias("parts"))
    )


def _find_shared_fragments(
    texts: DataFrame, min_bytes: int, slice_fragments: int, materialize: Materializer
) -> DataFrame:
    """Return the fragments whose minimizer occurs more than once, along with their bytes."""
    schema = "doc_id bigint, bucket bigint, start int, end int, anchor int"
    anchors = map_batches(texts, _find_anchors, schema, min_bytes=min_bytes)
    # A slice size of at least sqrt(count) bounds both each slice and the number of per-slice first occurrences.
    num_slices = ceil(
        col("count") / greatest(sqrt("count"), lit(slice_fragments))
    ).alias("slices")
    with workspace(texts.sparkSession) as stage:
        shared_buckets = stage(
            anchors.groupBy("bucket")
            .count()
            .where("count > 1")
            .select("bucket", num_slices)
        )
        shared_anchors = salted_join(
            anchors, shared_buckets, shared_buckets, ["doc_id", "start"]
        ).withColumns(
            {
                "bucket": xxhash64("bucket", salt(col("slices"), "doc_id", "start")),
                "sliced": col("slices") > 1,
            }
        )
        fragments_by_doc = stage(
            _group_by_document(
                shared_anchors, "bucket", "start", "end", "anchor", "sliced"
            )
        )
        schema += ", sliced boolean, bytes binary"
        return materialize(
            map_batches(texts.join(fragments_by_doc, "doc_id"), _cut_fragments, schema)
        )


def _find_duplicate_spans(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return spans of duplicate windows, plus each slice's first-occurrence blocks with their bytes in ``undecided``."""
    sorted_fragments = (
        fragments.drop("end")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "start")
    )
    schema = "doc_id bigint, start int, end int, anchor int, undecided binary"
    return map_batches(sorted_fragments, _sort_buckets, schema, min_bytes=min_bytes)


def _resolve_identical_spans(spans: DataFrame) -> DataFrame:
    """Mark all but the earliest of identical undecided spans as duplicates. Each slice contributes at most one copy."""
    window_spec = Window.partitionBy("undecided").orderBy("doc_id", "start")
    return spans.withColumn(
        "undecided", when(row_number().over(window_spec) == 1, col("undecided"))
    )


def _reanchor_blocks_by_core(
    blocks: DataFrame, min_bytes: int, slice_fragments: int
) -> DataFrame:
    """Convert undecided blocks to fragments anchored at their cores, or to single windows if the core is a hot key."""
    core_expr = f"substring(undecided, anchor + 1, {max(min_bytes - _WINDOWS_PER_BLOCK + 1, 0)})"
    blocks = blocks.withColumn("bucket", expr(f"xxhash64({core_expr})"))
    hot_blocks, other_blocks = split_by_candidate_ids(
        blocks,
        blocks.groupBy("bucket")
        .count()
        .where(col("count") > slice_fragments)
        .drop("count"),
    )
    block_fragments = other_blocks.selectExpr(
        "doc_id", "start", "undecided AS bytes", "bucket", "anchor", "false AS sliced"
    )
    return block_fragments.unionByName(_single_windows(hot_blocks, min_bytes))


def _single_windows(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Explode undecided spans into one fragment per window, anchored at the window's start."""
    windows = spans.withColumn(
        "shift", expr(f"explode(sequence(0, end - start - {min_bytes}))")
    ).selectExpr(
        "doc_id",
        "start + shift AS start",
        f"substring(undecided, shift + 1, {min_bytes}) AS bytes",
    )
    return windows.selectExpr(
        "*", "xxhash64(bytes) AS bucket", "0 AS anchor", "false AS sliced"
    )


def _find_anchors(batches: Batches, min_bytes: int) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        chunk_starts = range(0, len(data) - min_bytes + 1, _WINDOWS_PER_CHUNK)
        if chunk_fragments := [
            _compute_fragments(data, offsets, chunk_start, min_bytes)
            for chunk_start in chunk_starts
        ]:
            doc_indices, buckets, starts, ends, anchors = map(
                np.concatenate, zip(*chunk_fragments)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "bucket": buckets.view(np.int64),
                    "start": (starts - offsets[doc_indices]).astype(np.int32),
                    "end": (ends - offsets[doc_indices]).astype(np.int32),
                    "anchor": anchors.astype(np.int32),
                }
            )


def _compute_fragments(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, bucket, start, end and anchor offset of each fragment in one chunk of windows."""
    chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + min_bytes - 1]
    kgram_size = (min_bytes + 2) // 3
    hashes = hash_spans(
        chunk, slice(len(chunk) - kgram_size + 1), slice(kgram_size, None)
    )

    # Sliding-window minimum by doubling. The low 32 bits of each value hold its position, which also breaks ties.
    minimizers = (hashes * GOLDEN_RATIO_64) & ~np.uint64(0xFFFFFFFF) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    kgrams_per_window = min_bytes - kgram_size + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[
        offsets[
            slice(
                *np.searchsorted(offsets, [chunk_start, chunk_start + len(minimizers)])
            )
        ]
        - chunk_start
    ] = True
    bounds = chunk_start + np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    ends = np.minimum(bounds[1:] + min_bytes - 1, offsets[doc_indices + 1])
    has_full_window = ends - bounds[:-1] >= min_bytes
    doc_indices = doc_indices[has_full_window]
    starts = bounds[:-1][has_full_window]
    ends = ends[has_full_window]
    anchor_positions = (minimizers[starts - chunk_start] & 0xFFFFFFFF).view(np.int64)
    buckets = hashes[anchor_positions]
    anchors = chunk_start + anchor_positions - starts

    keep_mask = np.ones(len(starts), bool)
    for head, tail in _find_periodic_runs(
        data,
        buckets,
        starts,
        ends,
        chunk_start + anchor_positions,
        offsets[doc_indices],
    ):
        ends[head], anchors[head], keep_mask[head + 1 : tail + 1] = (
            ends[tail],
            _PERIODIC_MARKER,
            False,
        )
    return (
        doc_indices[keep_mask],
        buckets[keep_mask],
        starts[keep_mask],
        ends[keep_mask],
        anchors[keep_mask],
    )


def _find_periodic_runs(
    data: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchor_positions: np.ndarray,
    doc_starts: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last fragment index of each run that repeats the text one anchor earlier.

    Periodic text, such as a line of dashes, has an anchor in every period. Merging these runs before the shuffle
    avoids emitting one fragment per byte.
    """
    matches_previous = np.concatenate(
        [
            [False],
            (buckets[1:] == buckets[:-1]) & (doc_starts[1:] == doc_starts[:-1]),
            [False],
        ]
    )
    for first, last in (
        np.flatnonzero(matches_previous[1:] != matches_previous[:-1])
        .reshape(-1, 2)
        .tolist()
    ):
        # The windows of a run's last anchors extend past the periodic text.
        head = first + 1
        period = anchor_positions[first + 1] - anchor_positions[first]
        if last > head and starts[head] - period >= doc_starts[head]:
            mismatches = (
                data[starts[head] : ends[last]]
                != data[starts[head] - period : ends[last] - period]
            )
            periodic_end = starts[head] + (
                mismatches.argmax() if mismatches.any() else len(mismatches)
            )
            tail = (
                head + np.searchsorted(ends[head : last + 1], periodic_end, "right") - 1
            )
            if tail > head:
                yield head, tail


def _cut_fragments(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["parts"].value_lengths().to_numpy()
        )
        fragments = pa.RecordBatch.from_struct_array(batch["parts"].flatten())
        fragments = fragments.add_column(0, "doc_id", batch["doc_id"].take(doc_indices))
        for chunk in chunk_slices(len(fragments), _FRAGMENTS_PER_BATCH):
            starts, ends, anchors = (
                fragments[name][chunk].to_numpy() for name in ("start", "end", "anchor")
            )
            sizes = (ends - starts) * (anchors != _PERIODIC_MARKER)
            fragment_bytes = to_binary_array(
                data[concat_ranges(offsets[doc_indices[chunk]] + starts, sizes)],
                lengths_to_offsets(sizes),
            )
            yield fragments[chunk].append_column("bytes", fragment_bytes)


def _sort_buckets(batches: Batches, min_bytes: int) -> Batches:
    for batch in rebatch_by_key(batches, "bucket", _FRAGMENTS_PER_BATCH):
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        anchors = batch["anchor"].to_numpy().astype(np.int64)
        buckets = run_offsets(batch["bucket"].to_numpy())
        is_duplicate = _flag_duplicate_windows(
            data, offsets, anchors, buckets, min_bytes
        )
        is_valid_window = (
            np.arange(is_duplicate.shape[1]) <= (np.diff(offsets) - min_bytes)[:, None]
        )
        is_undecided = (
            is_valid_window
            & ~is_duplicate
            & batch["sliced"].to_numpy(zero_copy_only=False)[:, None]
        )

        for mask in (is_duplicate, is_undecided):
            rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
            rows = rows[::2]
            shifts = edges[::2]
            sizes = edges[1::2] - edges[::2] + min_bytes - 1
            if mask is is_undecided:
                rows, shifts, sizes = _blocks(rows, shifts, sizes, anchors, min_bytes)
                undecided_bytes = to_binary_array(
                    data[concat_ranges(offsets[rows] + shifts, sizes)],
                    lengths_to_offsets(sizes),
                )
            else:
                undecided_bytes = pa.nulls(len(rows), pa.large_binary())
            starts = batch["start"].to_numpy()[rows] + shifts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts.astype(np.int32),
                    "end": (starts + sizes).astype(np.int32),
                    "anchor": ((anchors[rows] - shifts) % _WINDOWS_PER_BLOCK).astype(
                        np.int32
                    ),
                    "undecided": undecided_bytes,
                }
            )


def _blocks(
    rows: np.ndarray,
    shifts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into blocks by the distance from window start to anchor, which is the same for equal windows."""
    max_distance = anchors[rows] - shifts
    min_distance = max_distance - (sizes - min_bytes)
    block_counts = (
        max_distance // _WINDOWS_PER_BLOCK - min_distance // _WINDOWS_PER_BLOCK + 1
    )
    core_distance = (
        concat_ranges(min_distance // _WINDOWS_PER_BLOCK, block_counts)
        * _WINDOWS_PER_BLOCK
    )
    rows, max_distance, min_distance = (
        np.repeat(values, block_counts) for values in (rows, max_distance, min_distance)
    )
    max_distance, min_distance = np.minimum(
        max_distance, core_distance + _WINDOWS_PER_BLOCK - 1
    ), np.maximum(min_distance, core_distance)
    return rows, anchors[rows] - max_distance, max_distance - min_distance + min_bytes


def _flag_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return a (fragment, window) mask of the windows that also occur in an earlier fragment of the same bucket."""
    anchor_positions = offsets[:-1] + anchors
    suffix_lengths = offsets[1:] - anchor_positions
    forward_order, forward_lcp = sort_suffixes(
        data, anchor_positions, suffix_lengths, buckets
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchor_positions, anchors, buckets
    )
    forward_ranks = np.argsort(forward_order)
    backward_ranks = np.argsort(backward_order)

    is_duplicate = np.zeros((len(anchors), anchors.max() + 1), bool)
    for distance in range(anchors.max() + 1):
        # Windows starting ``distance`` bytes before their anchors are equal if they share an LCP interval in both orders.
        rows = np.flatnonzero(
            (anchors >= distance) & (suffix_lengths >= min_bytes - distance)
        )
        forward_groups = np.cumsum(forward_lcp < min_bytes - distance)[
            forward_ranks[rows]
        ]
        backward_groups = np.cumsum(backward_lcp < distance)[backward_ranks[rows]]
        window_keys = forward_groups << 32 | backward_groups
        order = np.argsort(window_keys, kind="stable")
        duplicate_rows = rows[order[1:][np.diff(window_keys[order]) == 0]]
        is_duplicate[duplicate_rows, anchors[duplicate_rows] - distance] = True
    return is_duplicate


def _cut_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_indices = np.repeat(
            np.arange(len(batch)),
            batch["parts"].value_lengths().fill_null(0).to_numpy(),
        )
        # Leave a one-byte gap between texts so that spans from different documents can't merge.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            np.sort(padded_offsets[doc_indices] + field.to_numpy())
            for field in batch["parts"].flatten().flatten()
        )
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[doc_indices], ends - padded_offsets[doc_indices]],
            ["start", "end"],
        )

        # Segments between split points alternate between retained and removed, so take every other one.
        split_points = np.sort(
            np.concatenate(
                [offsets[:-1], offsets[1:], starts - doc_indices, ends - doc_indices]
            )
        )
        pieces = (
            to_binary_array(data, split_points)
            .take(np.arange(0, len(split_points), 2))
            .cast(pa.binary())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "pieces": pa.ListArray.from_arrays(
                    span_offsets + np.arange(len(offsets)), pieces
                ),
            }
        )
