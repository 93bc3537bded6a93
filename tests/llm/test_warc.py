import hashlib
import io
import re

import pyarrow as pa
import pytest
import zstandard

from starwright.llm.seekable import SeekableReader, SeekableWriter
from starwright.llm.warc import WarcArchive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_ids,
    random_text,
    make_noisy_df,
)

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
AROUND_100_BYTES = ["é" * 49 + "a", "é" * 50] * 3
HTML = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *AROUND_100_BYTES,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(1, 50_000),
        *[random_text(2, 90)] * 30,
    ]
)
URLS = {
    None: "about:invalid",
    "http://a.example/é b\r\nPage-ID: 0": "http://a.example/%C3%A9%20b%0D%0APage-ID:%200",
}


def make_pages_df(spark, html_by_id):
    schema = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return make_noisy_df(
        spark,
        [
            (page_id, list(URLS)[page_id % 2], html)
            for page_id, html in html_by_id.items()
        ],
        schema,
        (None, "", ""),
    )


def test_records_round_trip_via_full_scan_and_index_lookup(spread_out, tmp_path):
    WarcArchive.write(
        make_pages_df(spread_out, HTML),
        str(tmp_path),
        frame_bytes=1200,
        bundle_bytes=1500,
    )
    archive = WarcArchive(spread_out, str(tmp_path))
    expected = {}
    for page_id, html in HTML.items():
        payload = (html or "").encode()
        first_id = min(other_id for other_id in HTML if HTML[other_id] == html)
        record_type, refers_to = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        url = list(URLS.values())[page_id % 2]
        expected[page_id] = (
            record_type,
            url,
            refers_to,
            len(payload),
            digest,
            payload if refers_to is None else None,
        )

    assert collect_by_id(archive.records().drop("record_id")) == expected
    assert collect_by_id(
        archive.fetch(archive.index.where("page_id % 3 = 0")).drop("record_id")
    ) == {page_id: record for page_id, record in expected.items() if page_id % 3 == 0}
    assert not archive.index.where("frame > 0 AND offset > 0").isEmpty()

    bundles = [path.read_bytes() for path in tmp_path.glob("bundles/*.warc.zst")]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(b"".join(bundles)), read_across_frames=True)
        .read()
    )
    response_ids = re.findall(
        rb"WARC-Type: response\r\nWARC-Record-ID: (\S+)", decompressed
    )
    refers_to_ids = re.findall(rb"WARC-Refers-To: (\S+)", decompressed)
    assert len(response_ids) + len(refers_to_ids) == len(HTML) and set(
        refers_to_ids
    ) <= set(response_ids)


def test_frames_are_decompressed_independently():
    writer = SeekableWriter(frame_bytes=10)
    assert [writer.add(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    content = writer.finish()
    content[12] ^= 0xFF  # Deliberately corrupt a byte in the first frame.
    reader = SeekableReader(pa.BufferReader(content))
    assert len(reader) == 2 and reader.frame(1) == b"third"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        WarcArchive.write(make_pages_df(spark, {}), str(tmp_path)).records().isEmpty()
    )
