"""Pack tokenized documents into fixed-length sequences using shortest-pack-first histogram packing.

The algorithm follows Krell et al. (2021). It only needs a histogram of chunk lengths, so the size of the packing
plan is bounded by the sequence length rather than the corpus size. Spark ranks the chunks and joins them to the plan.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from starwright.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from starwright.llm.inputs import prepare_texts
from starwright.llm.runtime import Batches, map_batches, store
from starwright.llm.tokenizing import (
    BATCH_BYTES,
    ID_TYPE,
    encode_documents,
    read_tokenizer_definition,
)
from starwright.operators.ordered import assign_surrogate_keys

SEQUENCE_LENGTH = 2048


class Placement(NamedTuple):
    """An assignment of ``count`` consecutively ranked chunks to consecutive sequences, one each, at ``offset``."""

    first_rank: int
    count: int
    first_sequence: int
    offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns (doc_id, start, length, doc_tokens, ids) per chunk, with the token ids as little-endian 32-bit
    integers. A null or empty text yields only ``end_id``. Rows with a null id are dropped, rows that share an id
    are deduplicated, and other columns are ignored. Empty input produces empty output.
    """
    return map_batches(
        prepare_texts(docs, id_column, text_column),
        _cut_documents,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
        definition=read_tokenizer_definition(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk from ``tokenize_and_split`` a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Chunks of equal length are ordered by (doc_id, start), so the result is deterministic. Existing ``sequence_id``
    and ``offset`` columns are replaced, and other columns are preserved. Empty input produces empty output.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    # Clamp out-of-range lengths into two bins, so that the histogram size is bounded for any input.
    length_bin = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(chunks.groupBy(length_bin).count().collect())
    plan = np.array(pack_shortest_first(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )

    # Turn the range join on rank into an equi-join by bucketing the ranks, with about one bucket per placement.
    bucket_width = sum(histogram.values()) // max(len(plan), 1) + 1
    placements = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, plan.T)))
    ).withColumn(
        "stretch",
        expr(
            f"explode(sequence(first_rank div {bucket_width}, (first_rank + count - 1) div {bucket_width}))"
        ),
    )
    keys = chunks.select("doc_id", "start", "length")
    assignments = (
        assign_surrogate_keys(
            keys, [desc("length"), "doc_id", "start"], "rank", start=0
        )
        .withColumn("stretch", expr(f"rank div {bucket_width}"))
        .join(broadcast(placements), "stretch")
        .where("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "doc_id",
            "start",
            "first_sequence + rank - first_rank AS sequence_id",
            "offset",
        )
    )
    return chunks.join(assignments, ["doc_id", "start"])


def pack_shortest_first(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign chunks, longest first, to the least-filled sequences that fit them, opening new sequences as needed.

    A pattern is a run of sequences that hold the same chunk lengths, and is filled as a unit. Each length splits
    at most one pattern and opens at most one, so there are at most ``2 * capacity`` patterns.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    patterns: list[tuple[int, int, int]] = (
        []
    )  # Min-heap of (used_tokens, first_sequence, num_sequences).
    placements, rank, next_sequence = [], 0, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, num_sequences = heapq.heappop(patterns)
            else:
                # Open only as many sequences as needed; a frequent length would otherwise get one per chunk.
                used_tokens = 0
                first_sequence = next_sequence
                num_sequences = -(-remaining // (capacity // length))
                next_sequence += num_sequences
            num_placed = min(remaining, num_sequences)
            placements.append(Placement(rank, num_placed, first_sequence, used_tokens))
            heapq.heappush(patterns, (used_tokens + length, first_sequence, num_placed))
            if num_placed < num_sequences:
                heapq.heappush(
                    patterns,
                    (
                        used_tokens,
                        first_sequence + num_placed,
                        num_sequences - num_placed,
                    ),
                )
            rank = rank + num_placed
            remaining = remaining - num_placed
    return placements


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into training sequences (sequence_id, n_tokens, offsets, ids), padded to ``capacity``.

    ``offsets`` holds each chunk's start position, from which attention masks and position ids can be derived.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    return map_batches(
        sequences.selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS offsets",
            "pieces.ids AS pieces",
        ),
        _pad_sequences,
        "sequence_id bigint, n_tokens bigint, offsets array<bigint>, ids array<int>",
        pad_id=pad_id,
        capacity=capacity,
    )


def _cut_documents(
    batches: Batches, definition: str, end_id: int, capacity: int
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, offsets = encode_documents(definition, batch["text"], end_id)
        doc_tokens = np.diff(offsets)
        chunk_counts = -(-doc_tokens // capacity)
        starts = capacity * concat_ranges(0, chunk_counts)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], chunk_counts) + starts, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": np.repeat(doc_tokens, chunk_counts),
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )


def _pad_sequences(batches: Batches, pad_id: int, capacity: int) -> Batches:
    for batch in batches:
        offsets = capacity * np.arange(len(batch) + 1)
        ids = np.full(offsets[-1], pad_id, np.int32)
        token_mask = np.arange(capacity) < batch["n_tokens"].to_numpy()[:, None]
        ids[token_mask.ravel()] = get_bytes_and_offsets(batch["pieces"].flatten())[
            0
        ].view(ID_TYPE)
        yield batch.drop_columns(["pieces"]).append_column(
            "ids", pa.ListArray.from_arrays(offsets, ids)
        )
