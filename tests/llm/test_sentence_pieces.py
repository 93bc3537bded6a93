import copy
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starwright.llm import sentence_pieces
from starwright.llm.piece_model import SentencePieceModel
from starwright.llm.queries import PIECE_MODEL, sentence_piece_ids
from starwright.llm.sentence_pieces import (
    LibraryMismatchError,
    decode_batch,
    encode_batch,
)
from starwright.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    physical_plan,
    random_text,
    load_sample_texts,
)

FRAGMENTS = st.sampled_from(
    [*"abcdethinr  ▁\n.é語🙂�ༀ", "the", "tion", " " * 9, "ab" * 30, "<s>", "<0x41>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS, max_size=40).map("".join) | st.text(max_size=20), max_size=5
)


def build_synthetic_model(trims, model_type=2):
    """Build a serialized SentencePiece model with tied scores and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "ab": -1,
        "ba": -1,
        "aa": -2,
        "▁a": -3,
        "aba": -3,
        "b▁": -4,
        "▁ab": 0,
        "abab": -9,
        "▁▁": -5,
    }
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [
        (piece, score, 1)
        for piece, score in (scores | dict.fromkeys("ab▁", -10)).items()
    ]
    serialized_pieces = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    options = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, bytes([0x20, trims])
    )
    return b"".join(encode_field(1, piece) for piece in serialized_pieces) + options


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module", params=["published", "made up", "made up, trimming"])
def model(request, model_path):
    is_published = request.param == "published"
    return SentencePieceModel(
        Path(model_path).read_bytes()
        if is_published
        else build_synthetic_model("trimming" in request.param)
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_encode_batch_matches_sentencepiece(model, texts):
    assert encode_batch(model, texts).to_pylist() == [
        model.library.encode(text) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_decode_batch_matches_sentencepiece(model, data):
    # Control tokens, whitespace, and byte tokens that can form valid or invalid UTF-8 sequences.
    edge_case_ids = [
        token_id
        for token_id in (0, 1, 2, 6, 10, 13, 35, 198, 172, 229, 153, 132, 259, 28705)
        if token_id < len(model)
    ]
    id_lists = data.draw(
        st.lists(
            st.lists(
                st.sampled_from(edge_case_ids) | st.integers(0, len(model) - 1),
                max_size=8,
            )
        )
    )
    decoded = decode_batch(model, pa.array(id_lists, pa.list_(pa.int32())), check=False)
    assert decoded == [model.library.decode(ids) for ids in id_lists]


def test_round_trip_matches_sentencepiece_on_edge_cases_and_long_texts(
    spread_out, model_path, library
):
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 700_000),
            "the" * 30_000,
            " " * 5000,
            *["same text"] * 50,
        ]
    )
    encoded_df = sentence_pieces.encode(documents(spread_out, texts), model_path)
    expected = {doc_id: library.encode(text or "") for doc_id, text in texts.items()}
    assert collect_by_id(sentence_pieces.decode(encoded_df, model_path)) == {
        doc_id: (ids, library.decode(ids)) for doc_id, ids in expected.items()
    }


def test_decode_skips_null_and_unknown_ids(spark, model_path, library):
    ids = library.encode("two words")
    rows = [(1, None), (2, []), (3, [None, ids[0], -5, 32_000, *ids[1:]]), (None, ids)]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), model_path
    )
    assert collect_by_id(decoded_df.drop("ids")) == {
        1: ("",),
        2: ("",),
        3: ("two words",),
        None: ("two words",),
    }


def test_empty_input_returns_no_rows(spark, model_path):
    assert sentence_pieces.round_trip(documents(spark, {}), model_path).collect() == []


def test_mismatch_with_sentencepiece_raises():
    model = SentencePieceModel(build_synthetic_model(trims=False))
    corrupted_model = copy.copy(model)
    corrupted_model.merges = SentencePieceModel(
        build_synthetic_model(trims=False).replace(b"\x02ba", b"\x02bb")
    ).merges
    corrupted_model.opens = np.zeros(len(model), bool)
    with pytest.raises(LibraryMismatchError, match="other ids"):
        encode_batch(corrupted_model, ["a abba", "bbb ba"])
    with pytest.raises(LibraryMismatchError):
        decode_batch(corrupted_model, encode_batch(model, ["a a"]))


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="merge type"):
        SentencePieceModel(build_synthetic_model(trims=False, model_type=1))


def test_sample_documents_match_sentencepiece_without_shuffle(
    spark, medium_dir, library
):
    def compute_digests(ids):
        return (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    expected_ids = {
        doc_id: library.encode(text or "")
        for doc_id, text in load_sample_texts(medium_dir).items()
    }
    result_df = sentence_piece_ids(spark, medium_dir)
    assert collect_by_id(result_df) == {
        doc_id: (len(ids), *compute_digests(ids))
        for doc_id, ids in expected_ids.items()
    }
    assert "Exchange" not in physical_plan(result_df)
