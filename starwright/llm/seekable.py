"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file. A reader
that supports the format can fetch a single frame with two small reads at the end of the file and one for the frame.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame and the seek table footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_FRAME_HEADER = struct.Struct("<II")  # Magic, size.
_ENTRY = struct.Struct("<II")  # Compressed size, decompressed size.
_FOOTER = struct.Struct("<IBI")  # Frame count, descriptor, magic.


class SeekableWriter:
    """Builds a seekable file in memory. A frame is flushed once it reaches ``frame_bytes``; records are never split."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._file = bytearray()
        self._frame = bytearray()
        self._entries = []

    @property
    def compressed_bytes(self) -> int:
        return len(self._file)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytearray:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(
            [*self._entries, _FOOTER.pack(len(self._entries), 0, SEEKABLE_MAGIC)]
        )
        self._file += _FRAME_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        return self._file

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
        self._file += compressed
        self._frame = bytearray()


class SeekableReader:
    """Reads and decompresses frames by index from an open seekable file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER.size)
        )
        num_frames, descriptor, magic = _FOOTER.unpack(footer)
        if magic != SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file doesn't end in a plain seek table")
        seek_table = file.read_at(
            num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
        )
        self._file = file
        self._offsets = list(
            accumulate((size for size, _ in _ENTRY.iter_unpack(seek_table)), initial=0)
        )

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
