import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import queries
from starwright.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    pack_shortest_first,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    random_text,
    load_sample_texts,
    encode_texts,
)


def check_sequence_sizes(pieces, capacity):
    """Assert that (sequence, offset, length) triples fill sequences 0, 1, ... contiguously, and return their sizes."""
    sizes = Counter()
    for sequence, offset, length in sorted(pieces):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    assert list(sizes) == list(range(len(sizes))) and all(
        size <= capacity for size in sizes.values()
    )
    return list(sizes.values())


def planned_placements(histogram, capacity):
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    slots = [
        (placement, i)
        for placement in pack_shortest_first(histogram, capacity)
        for i in range(placement.count)
    ]
    assert [placement.first_rank + i for placement, i in slots] == list(
        range(len(lengths))
    )
    return [
        (placement.first_sequence + i, placement.offset, length)
        for (placement, i), length in zip(slots, lengths)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 40)))
def test_plan_places_every_piece_exactly_once(histogram):
    check_sequence_sizes(planned_placements(histogram, 20), 20)


def reference_packing(histogram, capacity):
    """Place each piece in the shortest sequence; if it does not fit, open enough for all remaining pieces of its length."""
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    sizes = []
    placements = []
    for i, length in enumerate(lengths):
        if min(sizes, default=capacity) + length > capacity:
            sizes += [0] * math.ceil(lengths[i:].count(length) / (capacity // length))
        shortest = sizes.index(min(sizes))
        placements.append((shortest, sizes[shortest], length))
        sizes[shortest] += length
    return placements


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 40)))
def test_histogram_plan_matches_reference_packing(histogram):
    assert planned_placements(histogram, 20) == reference_packing(histogram, 20)


def test_pieces_go_to_shortest_pack_and_equal_lengths_share_packs():
    assert planned_placements({7: 1, 6: 1, 3: 2, 1: 1}, 10) == [
        (0, 0, 7),
        (1, 0, 6),
        (1, 6, 3),
        (0, 7, 3),
        (1, 9, 1),
    ]
    assert check_sequence_sizes(planned_placements({1: 4096}, 2048), 2048) == [
        2048,
        2048,
    ]
    assert len(pack_shortest_first({1000: 10**12, 48: 10**11}, 2048)) == 3
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_shortest_first({11: 1}, 10)


def test_sequences_contain_every_token_exactly_once(spread_out, byte_tokenizer):
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *[""] * 50,
            *(random_text(seed, seed % 40) for seed in range(100)),
            random_text(0, 9000),
        ]
    )
    packed_df = pack(
        tokenize_and_split(
            documents(spread_out, texts), byte_tokenizer, 1, capacity=64
        ),
        capacity=64,
    )
    pieces = packed_df.orderBy("doc_id", "start").collect()
    sequences = (
        assemble_sequences(packed_df, pad_id=-1, capacity=64)
        .orderBy("sequence_id")
        .collect()
    )

    sizes = check_sequence_sizes(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )
    for row, size in zip(sequences, sizes, strict=True):
        assert row.n_tokens == size and row.ids[size:] == [-1] * (64 - size)
    reconstructed = {key: [] for key in texts}
    for piece in pieces:
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and piece.offset in sequences[piece.sequence_id].offsets
        )
        reconstructed[piece.doc_id] += sequences[piece.sequence_id].ids[
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == {
        key: [*ids, 1] for key, ids in encode_texts(byte_tokenizer, texts).items()
    }


def test_empty_input_returns_no_sequences(spark, byte_tokenizer):
    assert assemble_sequences(
        pack(tokenize_and_split(documents(spark, {}), byte_tokenizer, 1)), 0
    ).isEmpty()


def test_sample_documents_are_packed_with_little_padding(
    spark, medium_dir, byte_tokenizer
):
    token_ids = {
        key: np.array([*ids, 1], "<u4")
        for key, ids in encode_texts(
            byte_tokenizer, load_sample_texts(medium_dir)
        ).items()
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    for piece in pieces:
        doc_tokens = token_ids[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(doc_tokens[piece.start :][: piece.length]),
            len(doc_tokens),
        )
    sizes = check_sequence_sizes(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 2048
    )
    assert sum(sizes) == sum(map(len, token_ids.values())) > 0.98 * 2048 * len(sizes)
