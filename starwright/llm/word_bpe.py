"""BPE encoding using a lookup table of distinct words, and decoding using a vocabulary lookup.

If a tokenizer drops whitespace, a text's token IDs are the concatenation of its words' token IDs. Texts are
split into words, each distinct word is tokenized once, and the IDs are joined back by position. Frequent words
are hot keys that would skew the join, so a bounded number of them are broadcast and resolved map-side. Only
occurrences of the remaining words are exploded into rows and shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    log2,
    octet_length,
    parse_json,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from starwright.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    chunk_slices,
    split_batches_by_bytes,
    hash_spans,
)
from starwright.llm.inputs import quoted_col, prepare_texts
from starwright.llm.runtime import Batches, map_batches, store, workspace
from starwright.llm.tokenizing import (
    encode_texts,
    load_tokenizer,
    read_tokenizer_definition,
)

MAX_BROADCAST_WORDS = 500_000
BROADCAST_WORD_BYTES = 32

_COUNT_BATCH_BYTES = 4 << 20
_LOOKUP_BATCH_BYTES = 1 << 20
_MERGE_BATCH_BYTES = 1 << 18
_HASH_BATCH_SIZE = 1 << 13
_WORDS_PER_CALL = 24
_SEPARATOR = "\x01"


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full text, without adding special tokens.

    Null, empty and blank texts produce no tokens, and texts are never truncated. Rows with a null ID are dropped,
    the rest are deduplicated by ID, and other columns are ignored. Empty input produces an empty result.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    partial_encodings = _join_word_tokens(
        prepare_texts(docs, id_column, text_column), definition, broadcast_words
    )
    return map_batches(
        partial_encodings,
        _fill_gaps,
        "doc_id bigint, ids array<int>",
        id_type=_token_id_dtype(definition),
    )


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode token IDs, keeping special tokens, and return ``doc_id``, ``ids`` and the ``decoded`` text.

    Null and out-of-vocabulary token IDs are skipped, and a null or empty list decodes to an empty string.
    Rows are decoded independently, regardless of ``doc_id``. The vocabulary, whose size is fixed by the tokenizer
    file, is sent to tasks as an array indexed by token ID, so lookups run in the JVM without a shuffle. Python
    workers are needed only if the tokenizer defines its own decoder.
    """
    tokenizer = load_tokenizer(read_tokenizer_definition(tokenizer_path))
    df = encoded.select(
        quoted_col(id_column).cast("bigint"), quoted_col(ids_column).cast("array<int>")
    ).toDF("doc_id", "ids")
    vocab = _vocab_array(tokenizer)
    pieces = transform(coalesce("ids", array()), lambda token_id: get(vocab, token_id))
    if tokenizer.decoder is None:
        return df.withColumn("decoded", array_join(pieces, " "))
    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_batches(
        df.withColumn("pieces", pieces),
        _apply_decoder,
        schema,
        decoder=tokenizer.decoder,
    )


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode the documents, then decode the result."""
    return decode(
        encode(docs, tokenizer_path, broadcast_words, id_column, text_column),
        tokenizer_path,
    )


def _join_word_tokens(
    texts: DataFrame, definition: str, broadcast_words: int
) -> DataFrame:
    """Return each document's frequent-word tokens (``draft``), rare-word tokens (``fillers``) and insert offsets (``gaps``)."""
    _require_whitespace_tokenizer(definition)
    spark = texts.sparkSession
    with workspace(spark) as stage:
        with workspace(spark) as stage_table:
            partial_counts = map_batches(
                texts, _count_words, "word string, count bigint"
            )
            word_counts = partial_counts.groupBy("word").agg(
                F.sum("count").alias("count")
            )
            word_table = stage_table(
                map_batches(
                    word_counts,
                    _encode_words,
                    "word string, count bigint, ids binary",
                    definition=definition,
                )
            )
            frequent = spark.sparkContext.broadcast(
                _select_frequent_words(word_table, broadcast_words)
            )
            rare_words = map_batches(
                texts,
                _rare_words,
                "doc_id bigint, position int, word string",
                frequent=frequent,
            )
            rare_words = stage(
                rare_words.join(word_table, "word").drop("word", "count")
            )
        ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
        rare_tokens = store(
            rare_words.repartition("doc_id")
            .groupBy("doc_id")
            .agg(ordered_ids.alias("fillers"))
        )

    schema = "doc_id bigint, draft binary, gaps array<int>"
    frequent_tokens = map_batches(
        texts,
        _draft_documents,
        schema,
        frequent=frequent,
        id_type=_token_id_dtype(definition),
    )
    return frequent_tokens.join(rare_tokens, "doc_id", "left")


def _vocab_array(tokenizer: Tokenizer) -> Column:
    """Build the vocabulary array, with null for unused IDs. One constant-folded JSON literal needs only one JVM call."""
    pieces = [
        tokenizer.id_to_token(token_id)
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    return parse_json(lit(json.dumps(pieces))).cast("array<string>")


def _require_whitespace_tokenizer(definition: str) -> None:
    tokenizer = load_tokenizer(definition)
    per_word_ids, full_text_ids = (
        encode_texts(tokenizer, texts)[0]
        for texts in (["to", "be", "or"], ["to \t be\r\nor\v\f "])
    )
    if not np.array_equal(per_word_ids, full_text_ids):
        raise ValueError(
            "a word table needs a tokenizer that splits at white space and drops it"
        )


def _token_id_dtype(definition: str) -> np.dtype:
    return np.dtype(
        "<u2" if load_tokenizer(definition).get_vocab_size() <= 2**16 else "<u4"
    )


def _select_frequent_words(word_table: DataFrame, limit: int) -> pa.RecordBatch:
    """Return up to ``limit`` of the most frequent short words, sorted by ``hash``.

    The frequency cutoff comes from a histogram of at most 500 buckets. Words that occur once are never included.
    """
    short_words = word_table.where(
        octet_length("word") <= BROADCAST_WORD_BYTES
    ).withColumn("bar", floor(8 * log2("count")))
    cutoff, cumulative_words = 0, 0
    for bucket, num_words in sorted(
        short_words.groupBy("bar").count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > limit:
            cutoff = bucket
            break
    frequent = short_words.where(col("bar") > cutoff).select("word", "ids").toArrow()
    num_words, ids = (column.combine_chunks() for column in frequent.columns)
    return pa.record_batch(
        {"word": num_words, "ids": ids, "hash": _hash_words(num_words)}
    ).sort_by("hash")


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word that is short enough to broadcast. Longer words get 0."""
    hashes = np.zeros(len(words), np.uint64)
    short_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() <= BROADCAST_WORD_BYTES
    )
    for chunk in chunk_slices(len(short_indices), _HASH_BATCH_SIZE):
        data, offsets = get_bytes_and_offsets(words.take(short_indices[chunk]))
        hashes[short_indices[chunk]] = hash_spans(data, offsets[:-1], offsets[1:])
    return hashes


def _split_words(
    batches: Batches, batch_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Split texts on whitespace and yield each batch's document IDs, flattened words and per-document offsets."""
    for batch in split_batches_by_bytes(batches, "text", batch_bytes):
        words = pc.ascii_split_whitespace(batch["text"])
        yield batch["doc_id"], words.flatten(), words.offsets.to_numpy()


def _lookup_word_indices(words: pa.Array, frequent: pa.RecordBatch) -> np.ndarray:
    """Return each word's index in ``frequent``, or -1. Each distinct word is looked up once by hash, then verified."""
    if not len(frequent):
        return np.full(len(words), -1, np.int32)
    dict_encoded = words.dictionary_encode()
    hashes = _hash_words(dict_encoded.dictionary)
    indices = np.empty(len(dict_encoded.dictionary), np.int32)
    order = np.argsort(hashes)
    indices[order] = np.searchsorted(frequent["hash"].to_numpy()[:-1], hashes[order])
    indices[
        pc.not_equal(frequent["word"].take(indices), dict_encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
    ] = -1
    return indices[dict_encoded.indices.to_numpy()]


def _count_words(batches: Batches) -> Batches:
    for _, words, _ in _split_words(batches, _COUNT_BATCH_BYTES):
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "count"])


def _encode_words(batches: Batches, definition: str) -> Batches:
    id_type = _token_id_dtype(definition)
    for batch in batches:
        ids, offsets = _encode_concatenated(
            load_tokenizer(definition), batch["word"].to_numpy(False).tolist()
        )
        yield batch.append_column("ids", to_binary_array(ids.astype(id_type), offsets))
    load_tokenizer.cache_clear()  # Free the tokenizer; later stages don't need it.


def _encode_concatenated(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``encode_texts`` in fewer tokenizer calls by joining words with a separator.

    Falls back to encoding words individually if the output can't be split on the separator's token ID, for
    example when a word contains the separator.
    """
    separator_ids, _ = encode_texts(tokenizer, [_SEPARATOR])
    texts = [
        f" {_SEPARATOR} ".join([*words[chunk], ""])
        for chunk in chunk_slices(len(words), _WORDS_PER_CALL)
    ]
    ids, _ = encode_texts(tokenizer, texts)
    separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(separator_positions) != len(words):
        return encode_texts(tokenizer, words)
    return np.delete(ids, separator_positions), np.append(
        0, separator_positions - np.arange(len(separator_positions))
    )


def _rare_words(batches: Batches, frequent: Broadcast[pa.RecordBatch]) -> Batches:
    for doc_ids, words, offsets in _split_words(batches, _LOOKUP_BATCH_BYTES):
        rare_indices = np.flatnonzero(_lookup_word_indices(words, frequent.value) < 0)
        doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        positions = (rare_indices - offsets[doc_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "position": positions,
                "word": words.take(rare_indices),
            }
        )


def _draft_documents(
    batches: Batches, frequent: Broadcast[pa.RecordBatch], id_type: np.dtype
) -> Batches:
    """Yield each document's compressed frequent-word token IDs and the offsets at which to insert its rare words."""
    compressor = zstandard.ZstdCompressor(level=1)
    for doc_ids, words, offsets in _split_words(batches, _LOOKUP_BATCH_BYTES):
        indices = _lookup_word_indices(words, frequent.value)
        data, word_offsets = get_bytes_and_offsets(
            frequent.value["ids"]
            .take(pa.array(indices, mask=indices < 0))
            .fill_null(b"")
        )
        rare_indices = np.flatnonzero(indices < 0)
        gap_offsets, doc_offsets = (
            np.searchsorted(rare_indices, offsets),
            word_offsets[offsets],
        )
        gaps = (
            word_offsets[rare_indices]
            - np.repeat(doc_offsets[:-1], np.diff(gap_offsets))
        ) // id_type.itemsize
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "draft": [
                    compressor.compress(data[start:end])
                    for start, end in pairwise(doc_offsets)
                ],
                "gaps": pa.ListArray.from_arrays(gap_offsets, gaps.astype(np.int32)),
            }
        )


def _fill_gaps(batches: Batches, id_type: np.dtype) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    for batch in split_batches_by_bytes(batches, "draft", _MERGE_BATCH_BYTES):
        frequent_ids = [
            np.frombuffer(decompressor.decompress(compressed), id_type)
            for compressed in batch["draft"].to_pylist()
        ]
        doc_offsets = lengths_to_offsets([len(token_ids) for token_ids in frequent_ids])
        gap_counts = batch["gaps"].value_lengths().to_numpy()
        gaps = batch["gaps"].flatten().to_numpy() + np.repeat(
            doc_offsets[:-1], gap_counts
        )
        rare_id_bytes, rare_offsets = get_bytes_and_offsets(batch["fillers"].flatten())
        rare_offsets = rare_offsets // id_type.itemsize
        ids = np.insert(
            np.concatenate(frequent_ids),
            np.repeat(gaps, np.diff(rare_offsets)),
            rare_id_bytes.view(id_type),
        )
        id_lists = pa.ListArray.from_arrays(
            doc_offsets + rare_offsets[lengths_to_offsets(gap_counts)],
            ids.astype(np.int32),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _apply_decoder(batches: Batches, decoder: Decoder) -> Batches:
    for batch in batches:
        texts = (
            decoder.decode(pieces.values.drop_null().to_pylist())
            for pieces in batch["pieces"]
        )
        yield batch.drop_columns("pieces").append_column(
            "decoded", pa.array(texts, pa.string())
        )
