"""Store token ids as binary shards, each a single compressed file containing a wavelet matrix.

The same file supports both training, which reads whole documents, and corpus analysis, which looks up the token at
a position or counts and locates a token's occurrences without decoding the other tokens.

A shard is a single checksummed Zstandard frame. Its contents are little-endian: the header (magic, token count,
document count, plane count), the document ids and token offsets as 64-bit integers, and the bit planes.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    split_batches_by_bytes,
)
from starwright.llm.files import (
    resolve_folder_uri,
    open_file,
    require_empty_folder,
    write_file,
)
from starwright.llm.inputs import quoted_col, prepare_texts
from starwright.llm.runtime import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    workspace,
    write_table,
)
from starwright.llm.tokenizing import (
    BATCH_BYTES,
    ID_TYPE,
    encode_documents,
    read_tokenizer_definition,
)
from starwright.llm.wavelet import WaveletMatrix
from starwright.operators.ordered import running_sum, with_window_functions

MAGIC = b"WAVETOK1"
SHARD_TOKENS = 1 << 24

_HEADER = struct.Struct("<8sqqq")
_LOOKUP_STRIDE = 1 << 20
_SELECTS_PER_BATCH = 1 << 16
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shard:
    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            MAGIC, self.tokens.length, len(self.doc_ids), len(self.tokens.planes)
        )
        doc_index = np.concatenate([self.doc_ids, self.offsets]).astype("<i8")
        content = b"".join(
            [header, doc_index, *(plane.packed for plane in self.tokens.planes)]
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(content)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Shard:
        content = zstandard.decompress(compressed)
        magic, num_tokens, num_docs, num_planes = _HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        doc_index = np.frombuffer(content, "<i8", 2 * num_docs + 1, _HEADER.size)
        packed = np.frombuffer(
            content, np.uint8, offset=_HEADER.size + doc_index.nbytes
        )
        return cls(
            doc_index[:num_docs],
            doc_index[num_docs:],
            WaveletMatrix(packed.reshape(num_planes, -1), num_tokens),
        )


class TokenShards:
    """A folder of token shards. A ``position`` is a zero-based token index into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._uri = resolve_folder_uri(spark, f"{folder}/shards")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TokenShards:
        """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder in doc_id order.

        Each shard holds roughly ``shard_tokens`` tokens, and a document is never split across shards, however long it
        is. A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, rows are deduplicated
        by id, and other columns are ignored. Empty input produces no shards.
        """
        spark = docs.sparkSession
        sorted_texts = (
            prepare_texts(docs, id_column, text_column)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        shard_metadata = map_batches(
            sorted_texts,
            _write_shards,
            "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint",
            uri=resolve_folder_uri(spark, f"{folder}/shards"),
            definition=read_tokenizer_definition(tokenizer_path),
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        require_empty_folder(spark, folder)
        with workspace(spark) as stage:
            manifest = with_window_functions(
                stage(shard_metadata),
                [],
                ["first_doc_id"],
                {"end": running_sum("n_tokens")},
            )
            write_table(
                manifest.withColumn("start", expr("end - n_tokens")).drop("end"),
                f"{folder}/manifest",
            )
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``start`` position, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""
        return self._scan(
            _read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each token id using rank queries. An empty corpus returns no rows."""
        counts = self._scan(
            _count_tokens,
            "token bigint, occurrences bigint",
            tokens=sorted(set(tokens)),
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Find each ``position`` of a token id using select queries, with its ``doc_id`` and in-document ``offset``."""
        return self._scan(
            _find_token, "position bigint, doc_id bigint, offset bigint", token=token
        )

    def tokens_at(
        self, positions: DataFrame, position_column: str = "position"
    ) -> DataFrame:
        """Look up the ``token`` at each distinct position. Null and out-of-range positions are dropped."""
        distinct_positions = positions.select(
            quoted_col(position_column).cast("bigint").alias("position")
        ).distinct()
        range_bins = expr(
            f"explode(sequence(start div {_LOOKUP_STRIDE}, (start + n_tokens) div {_LOOKUP_STRIDE}))"
        )
        positions_with_shard = (
            distinct_positions.withColumn(
                "stretch", expr(f"position div {_LOOKUP_STRIDE}")
            )
            .repartition("stretch")
            .join(self.manifest.withColumn("stretch", range_bins), "stretch")
            .where("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
        )
        return map_batches(
            positions_with_shard,
            _access_tokens,
            "position bigint, token bigint",
            uri=self._uri,
        )

    def _scan(
        self, batch_fn: Callable[..., Batches], schema: str, **options: object
    ) -> DataFrame:
        repartitioned_manifest = self.manifest.repartition(
            get_shuffle_partitions(self.manifest.sparkSession)
        )
        return map_batches(
            repartitioned_manifest, batch_fn, schema, uri=self._uri, **options
        )


def _write_shards(
    batches: Batches, uri: str, definition: str, end_id: int, shard_tokens: int
) -> Batches:
    text_batches = split_batches_by_bytes(
        batches, "text", min(BATCH_BYTES, shard_tokens)
    )
    for first_batch in text_batches:
        encoded_batches = []
        for batch in chain([first_batch], text_batches):
            token_ids, offsets = encode_documents(definition, batch["text"], end_id)
            encoded_batches.append(
                (
                    np.array(batch["doc_id"]),
                    np.diff(offsets),
                    token_ids.astype(np.min_scalar_type(token_ids.max())),
                )
            )
            if sum(len(encoded[2]) for encoded in encoded_batches) >= shard_tokens:
                break
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*encoded_batches))
        file_name = f"tokens_{doc_ids[0]}_{doc_ids[-1]}.wavelet.zst"
        write_file(
            uri,
            file_name,
            Shard(
                doc_ids, lengths_to_offsets(lengths), WaveletMatrix.of(token_ids)
            ).to_bytes(),
        )
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": doc_ids[:1],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(token_ids)],
            }
        )


def _load_shard(uri: str, file_name: str) -> Shard:
    with open_file(uri, file_name) as file:
        return Shard.from_bytes(file.read())


def _iter_shards(batches: Batches, uri: str) -> Iterator[tuple[int, Shard]]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield entry["start"], _load_shard(uri, entry["file"])


def _read_documents(batches: Batches, uri: str) -> Batches:
    for shard_start, shard in _iter_shards(batches, uri):
        token_ids = shard.tokens.values()
        for start, end in pairwise(
            run_offsets(shard.offsets[:-1] // _TOKENS_PER_BATCH)
        ):
            offsets = shard.offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        token_ids[offsets[0] : offsets[-1]].astype(ID_TYPE),
                        offsets - offsets[0],
                    ),
                }
            )


def _count_tokens(batches: Batches, uri: str, tokens: list[int]) -> Batches:
    for _, shard in _iter_shards(batches, uri):
        counts = [shard.tokens.count(token) for token in tokens]
        yield pa.record_batch(
            {
                "token": pa.array(tokens, pa.int64()),
                "occurrences": pa.array(counts, pa.int64()),
            }
        )


def _find_token(batches: Batches, uri: str, token: int) -> Batches:
    for shard_start, shard in _iter_shards(batches, uri):
        num_occurrences = shard.tokens.count(token)
        for start_rank in range(0, num_occurrences, _SELECTS_PER_BATCH):
            local_positions = shard.tokens.select(
                token,
                np.arange(
                    start_rank, min(start_rank + _SELECTS_PER_BATCH, num_occurrences)
                ),
            )
            doc_indices = np.searchsorted(shard.offsets, local_positions, "right") - 1
            yield pa.record_batch(
                {
                    "position": shard_start + local_positions,
                    "doc_id": shard.doc_ids[doc_indices],
                    "offset": local_positions - shard.offsets[doc_indices],
                }
            )


def _access_tokens(batches: Batches, uri: str) -> Batches:
    for batch in batches:
        shard_starts = batch["start"].to_numpy()
        positions = batch["position"].to_numpy()
        for start, end in pairwise(run_offsets(shard_starts)):
            tokens = _load_shard(uri, batch["file"][start].as_py()).tokens.access(
                positions[start:end] - shard_starts[start]
            )
            yield pa.record_batch({"position": positions[start:end], "token": tokens})
