import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm import queries, tokenizing, word_bpe
from starwright.llm.token_shards import TokenShards
from starwright.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    random_text,
    load_sample_texts,
    encode_texts,
)

TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *(random_text(seed % 7, 60) for seed in range(12)),
        random_text(99, 30_000),
    ]
)
TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u2009\u3000aZ9é'sß.!,\x00🙂", "  ", "<|endoftext|>"]
)


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(byte_tokenizer, texts):
    definition = tokenizing.read_tokenizer_definition(byte_tokenizer)
    ids, offsets = tokenizing.encode_documents(definition, pa.array(texts), 7)
    expected_encodings = tokenizing.load_tokenizer(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, 7] for encoding in expected_encodings
    ]


def test_small_word_cache_does_not_change_ids(byte_tokenizer):
    encoder = tokenizing.WordEncoder(Tokenizer.from_file(byte_tokenizer), slot_bits=3)
    texts = {0: "\x00" * 30} | {
        doc_id + 1: text or "" for doc_id, text in TEXTS.items()
    }
    for doc_id, ids in encode_texts(byte_tokenizer, texts).items():
        assert encoder.encode(pa.array([texts[doc_id]]))[0].tolist() == ids


def test_other_tokenizer_types_fall_back_to_full_text_encoding(word_tokenizer):
    texts = pa.array([text or "" for text in TEXTS.values()])
    ids, _ = tokenizing.encode_documents(
        tokenizing.read_tokenizer_definition(word_tokenizer), texts, 1
    )
    assert ids.tolist() == [
        token
        for tokens in encode_texts(word_tokenizer, TEXTS).values()
        for token in [*tokens, 1]
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (511, 2), (512, 300), (3000, 7), (1500, 100_000)]
)
def test_wavelet_matrix_access_count_and_select_match_numpy(length, alphabet):
    values = np.random.default_rng(length).integers(0, alphabet, length)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in [*values[:5].tolist(), alphabet, -1, 2**40]:
        positions = np.flatnonzero(values == value)
        assert matrix.count(value) == len(positions)
        assert (
            matrix.count(value, length // 3, length // 2)
            == (values[length // 3 : length // 2] == value).sum()
        )
        assert (
            matrix.select(value, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_shards_return_documents_tokens_counts_and_occurrences(
    spread_out, byte_tokenizer, tmp_path
):
    shard_dir = str(tmp_path / "token shards")
    TokenShards.write(
        documents(spread_out, TEXTS),
        shard_dir,
        byte_tokenizer,
        end_id=2,
        shard_tokens=600,
    )
    shards = TokenShards(spread_out, shard_dir)
    tokens_by_doc = {
        doc_id: [*tokens, 2]
        for doc_id, tokens in encode_texts(byte_tokenizer, TEXTS).items()
    }
    starts = dict(
        zip(tokens_by_doc, accumulate(map(len, tokens_by_doc.values()), initial=0))
    )
    corpus = [token for tokens in tokens_by_doc.values() for token in tokens]

    assert shards.manifest.count() > 5
    assert collect_by_id(shards.documents()) == {
        doc_id: (starts[doc_id], len(tokens), np.array(tokens, "<u4").tobytes())
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert collect_by_id(shards.count([2, 220, 70_000])) == {
        token: (corpus.count(token),) for token in (2, 220, 70_000)
    }
    assert collect_by_id(shards.occurrences(220)) == {
        starts[doc_id] + offset: (doc_id, offset)
        for doc_id, tokens in tokens_by_doc.items()
        for offset, token in enumerate(tokens)
        if token == 220
    }
    positions_df = spread_out.range(-7, len(corpus) + 20, 7).toDF("position")
    assert collect_by_id(shards.tokens_at(positions_df)) == {
        position: (corpus[position],) for position in range(0, len(corpus), 7)
    }
    with pytest.raises(FileExistsError):
        TokenShards.write(
            documents(spread_out, TEXTS), shard_dir, byte_tokenizer, end_id=2
        )


def test_empty_input_writes_no_shards(spark, byte_tokenizer, tmp_path):
    assert (
        TokenShards.write(documents(spark, {}), str(tmp_path), byte_tokenizer, 2)
        .documents()
        .isEmpty()
    )


def test_wavelet_shards_matches_tokenizer_on_sample_documents(
    spark, small_dir, byte_tokenizer
):
    tokens_by_doc = {
        doc_id: np.array([*tokens, 2], "<u4")
        for doc_id, tokens in encode_texts(
            byte_tokenizer, load_sample_texts(small_dir)
        ).items()
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = {
        doc_id: (start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    }
    assert collect_by_id(queries.wavelet_shards(spark, small_dir)) == expected


@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_word_bpe_encode_and_decode_match_tokenizer(
    spread_out, word_tokenizer, broadcast_words
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded_df = word_bpe.encode(
        documents(spread_out, TEXTS), word_tokenizer, broadcast_words
    )
    assert collect_by_id(word_bpe.decode(encoded_df, word_tokenizer)) == {
        doc_id: (ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encode_texts(word_tokenizer, TEXTS).items()
    }


def test_word_bpe_round_trip_matches_tokenizer(spread_out, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    assert collect_by_id(
        word_bpe.round_trip(
            documents(spread_out, TEXTS), word_tokenizer, broadcast_words=200
        )
    ) == {
        doc_id: (ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encode_texts(word_tokenizer, TEXTS).items()
    }
    assert word_bpe.round_trip(documents(spread_out, {}), word_tokenizer).isEmpty()


def test_encode_handles_hash_collisions_between_frequent_words(spark, word_tokenizer):
    # Synthetic collisions: trailing null bytes don't change a word's polynomial hash.
    texts = {1: "sol sol\0 sol\0\0 " * 3, 2: f" \0 {'x' * 40} sol\0"}
    encoded_df = word_bpe.encode(documents(spark, texts), word_tokenizer)
    assert dict(encoded_df.collect()) == encode_texts(word_tokenizer, texts)


def test_encode_distinguishes_words_with_control_characters(spark, word_tokenizer):
    # Synthetic input: each control character on its own, as a word suffix and as a word prefix.
    texts = {code: f"{chr(code)} sol{chr(code)} {chr(code)}mar" for code in range(32)}
    encoded_df = word_bpe.encode(documents(spark, texts), word_tokenizer)
    assert dict(encoded_df.collect()) == encode_texts(word_tokenizer, texts)


def test_decode_matches_tokenizer_with_small_arrow_batches(spark, word_tokenizer):
    session = spark.newSession()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    tokens_by_doc = encode_texts(word_tokenizer, TEXTS)
    encoded_df = session.createDataFrame(
        pa.table({"doc_id": list(tokens_by_doc), "ids": list(tokens_by_doc.values())})
    ).coalesce(2)
    assert collect_by_id(word_bpe.decode(encoded_df, word_tokenizer)) == {
        doc_id: (tokens, tokenizer.decode(tokens, skip_special_tokens=False))
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_decode_skips_unknown_ids_and_preserves_all_rows(spark, byte_tokenizer):
    ids = encode_texts(byte_tokenizer, {0: "más allá"})[0]
    rows = [(1, ids), (1, ids), (None, [None, *ids, -1, 999_999]), (2, None), (3, [])]
    decoded_df = word_bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1),
        byte_tokenizer,
    )
    assert [(row.doc_id, row.decoded) for row in decoded_df.collect()] == [
        (1, "más allá"),
        (1, "más allá"),
        (None, "más allá"),
        (2, ""),
        (3, ""),
    ]


def test_word_bpe_handles_empty_input_and_rejects_whitespace_preserving_tokenizer(
    spark, word_tokenizer, byte_tokenizer
):
    assert word_bpe.decode(
        word_bpe.encode(documents(spark, {}), word_tokenizer), word_tokenizer
    ).isEmpty()
    with pytest.raises(ValueError, match="white space"):
        word_bpe.encode(documents(spark, {}), byte_tokenizer)


def test_word_table_bpe_matches_tokenizer_on_sample_documents(
    spark, small_dir, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = {}
    for doc_id, ids in encode_texts(
        word_tokenizer, load_sample_texts(small_dir)
    ).items():
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )
    assert collect_by_id(queries.word_table_bpe(spark, small_dir)) == expected
