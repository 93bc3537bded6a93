"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

Records are grouped into independent frames. This compresses better than one frame per record while keeping
read amplification low. The index maps each record ID to its bundle, its frame and its offset within that
frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.llm.arrays import split_batches_by_bytes
from starwright.llm.classes import add_class_stats
from starwright.llm.files import (
    resolve_folder_uri,
    open_file,
    require_empty_folder,
    write_file,
)
from starwright.llm.inputs import quoted_col, deduplicate_by_id, text_or_empty
from starwright.llm.runtime import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    workspace,
    write_table,
)
from starwright.llm.seekable import SeekableReader, SeekableWriter

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "file": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"


class WarcArchive:
    """A folder of WARC bundles with an ``index`` of (record_id, page_id, file, frame, offset)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = spark.read.parquet(f"{folder}/index")
        self._uri = resolve_folder_uri(spark, f"{folder}/bundles")

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> WarcArchive:
        """Write one record per page to a new folder, with the full UTF-8 encoded HTML as the payload.

        Payloads of at least 100 bytes are deduplicated: the page with the smallest ID gets a response record and
        its duplicates get revisit records. Smaller payloads are always written as responses. Null HTML becomes
        an empty payload. A null or empty URL is written as ``about:invalid``, and whitespace, control and
        non-ASCII characters in URLs are percent-encoded. Rows with a null ID are dropped, the rest are
        deduplicated by ID, and other columns are ignored. Empty input produces no bundles.
        """
        spark = pages.sparkSession
        require_empty_folder(spark, folder)
        payload = text_or_empty(html_column).cast("binary")
        content = struct(
            payload.alias("payload"), text_or_empty(url_column).alias("url")
        )
        pages = pages.select(
            quoted_col(id_column).cast("bigint").alias("page_id"),
            content.alias("content"),
        )
        pages = deduplicate_by_id(pages, "page_id", "content").select(
            "page_id", "content.*"
        )
        with workspace(spark) as stage:
            large_pages = pages.where(length("payload") >= MIN_REVISIT_BYTES)
            digests = stage(
                large_pages.select(
                    "page_id", unhex(sha2("payload", 256)).alias("digest")
                )
            )
            revisits = add_class_stats(digests, "digest", "page_id").where(
                "page_id != smallest_id"
            )
            records = pages.join(
                revisits.selectExpr("page_id", "smallest_id AS refers_to"),
                "page_id",
                "left",
            )
            index = map_batches(
                records,
                _write_bundles,
                from_arrow_schema(_INDEX_SCHEMA).toDDL(),
                uri=resolve_folder_uri(spark, f"{folder}/bundles"),
                date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
                frame_bytes=frame_bytes,
                bundle_bytes=bundle_bytes,
            )
            write_table(index, f"{folder}/index")
        return cls(spark, folder)

    def records(self) -> DataFrame:
        """Read all records from the bundles. A response whose payload doesn't match its digest raises an error.

        ``payload_bytes`` and ``payload_digest`` always describe the full payload. For revisit records,
        ``payload`` is null and ``refers_to`` is the ID of the page that stores it.
        """
        files = (
            self.index.select("file")
            .distinct()
            .repartition(get_shuffle_partitions(self.index.sparkSession))
        )
        return map_batches(
            files,
            _scan_bundles,
            from_arrow_schema(_RECORDS_SCHEMA).toDDL(),
            uri=self._uri,
        )

    def fetch(self, keys_df: DataFrame, key: str = "record_id") -> DataFrame:
        """Fetch the records listed in ``keys_df`` by ``record_id`` or ``page_id``, reading only their frames."""
        locations = self.index.join(keys_df.select(key).distinct(), key, "left_semi")
        locations = locations.repartition("file").sortWithinPartitions("file", "frame")
        return map_batches(
            locations,
            _fetch_records,
            from_arrow_schema(_RECORDS_SCHEMA).toDDL(),
            uri=self._uri,
        )


def _make_record_id(page_id: int, digest: str) -> str:
    return uuid5(NAMESPACE_URL, f"urn:sha256:{digest}#{page_id}").urn


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _format_record(
    page_id: int, url: str, payload: bytes, refers_to: int | None, date: str
) -> tuple[str, bytes]:
    digest = hashlib.sha256(payload).hexdigest()
    record_id = _make_record_id(page_id, digest)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        original_id = _make_record_id(refers_to, digest)
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id}>",
            "Refers-To-Page-ID": refers_to,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _parse_headers(frame: bytes, start: int) -> tuple[dict[str, str], int]:
    end = frame.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in frame[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def _parse_record(frame: bytes, start: int) -> tuple[dict[str, object], int]:
    """Parse the record at offset ``start`` in a frame and return it with the offset of the next record."""
    warc_headers, block_start = _parse_headers(frame, start)
    http_headers, payload_start = _parse_headers(frame, block_start)
    end = block_start + int(warc_headers["Content-Length"])
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None if is_revisit else frame[payload_start:end]
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {warc_headers['WARC-Record-ID']} doesn't match its digest"
        )
    record = {
        "page_id": int(warc_headers["Page-ID"]),
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "url": warc_headers["WARC-Target-URI"],
        "refers_to": int(warc_headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload,
    }
    return record, end + len(_BLANK_LINE)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_bundles(
    batches: Batches, uri: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Batches:
    pages = _iter_rows(split_batches_by_bytes(batches, "payload", 4 << 20))
    for first_page in pages:
        writer = SeekableWriter(frame_bytes)
        index_entries = []
        for page in chain([first_page], pages):
            record_id, record = _format_record(**page, date=date)
            index_entries.append((record_id, page["page_id"], *writer.add(record)))
            if writer.compressed_bytes >= bundle_bytes:
                break
        # Name the file by content hash so another task attempt with a different row order can't overwrite it.
        content = writer.finish()
        file_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        write_file(uri, file_name, content)
        record_ids, page_ids, frames, offsets = zip(*index_entries)
        yield pa.record_batch(
            [record_ids, page_ids, [file_name] * len(index_entries), frames, offsets],
            schema=_INDEX_SCHEMA,
        )


def _scan_bundles(batches: Batches, uri: str) -> Batches:
    for entry in _iter_rows(batches):
        with open_file(uri, entry["file"]) as file:
            bundle = SeekableReader(file)
            for frame in map(bundle.frame, range(len(bundle))):
                records, offset = [], 0
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _fetch_records(batches: Batches, uri: str) -> Batches:
    for file_name, file_entries in groupby(_iter_rows(batches), itemgetter("file")):
        with open_file(uri, file_name) as file:
            bundle = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                file_entries, itemgetter("frame")
            ):
                frame = bundle.frame(frame_index)
                yield pa.RecordBatch.from_pylist(
                    [
                        _parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    ],
                    _RECORDS_SCHEMA,
                )
