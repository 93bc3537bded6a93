"""Warehouse metadata that can't be derived from table data, stored as small JSON files alongside the tables.

Not every file system can replace a file atomically. Each entry is therefore written twice, backup first, so that
one of its two files is intact no matter when a write is interrupted.
"""

from __future__ import annotations

import json
from threading import Lock

from pyspark.sql import SparkSession

from starwright.sources.folders import read_file, write_file


class CorruptMetadataError(ValueError):
    """Raised when a metadata entry exists but neither its primary file nor its backup is readable."""


class MetadataStore:
    """A key-value store of named JSON entries in one folder."""

    # A job's steps read and write concurrently, so striped locks serialize access to each entry.
    _locks = tuple(Lock() for _ in range(64))

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def read(self, name: str) -> dict:
        """Return an entry's content, or an empty dict if it was never written."""
        primary_path, backup_path = self._files(name)
        with self._lock(name):
            text = read_file(self._spark, primary_path)
            if (
                text is not None
                and not _is_json_object(text)
                and not _is_json_object(text := read_file(self._spark, backup_path))
            ):
                raise CorruptMetadataError(
                    f"{primary_path} is damaged and has no whole copy"
                )
        return json.loads(text or "{}")

    def write(self, name: str, content: dict) -> None:
        primary_path, backup_path = self._files(name)
        with self._lock(name):
            text = read_file(self._spark, primary_path)
            # After an interrupted write the backup may be the only intact copy, and must then be overwritten last.
            for location in (
                (backup_path, primary_path)
                if text is None or _is_json_object(text)
                else (primary_path, backup_path)
            ):
                write_file(self._spark, location, json.dumps(content).encode())

    def _files(self, name: str) -> tuple[str, str]:
        return f"{self._folder}/{name}.json", f"{self._folder}/{name}.spare"

    def _lock(self, name: str) -> Lock:
        return self._locks[hash((self._folder, name)) % len(self._locks)]


def _is_json_object(text: bytes | None) -> bool:
    try:
        return isinstance(json.loads(text or ""), dict)
    except ValueError:
        return False
