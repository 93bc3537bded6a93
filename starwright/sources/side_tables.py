"""Versioned side tables that cache results between job runs, such as checksums and statistics.

Each version has a cache key, its ``basis``: any JSON value that describes its dependencies. A run with a different
key gets a cache miss and starts from scratch. Versions alternate between two folders and become visible only once
committed to the metadata store, so a failed run leaves the last committed version intact.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starwright.sources.warehouse import Warehouse


class SideTable:
    """One run's view of a side table. ``rows`` holds the latest version if it matches ``basis``, and is otherwise None.

    With ``or_earlier``, the previous version can also match, which supports runs replayed after their commit.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, basis: object, or_earlier: bool = False
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._basis = basis
        versions = warehouse.notes.read(self._note).get("versions", [])
        matches = [
            version
            for version in versions[: 1 + or_earlier]
            if version["basis"] == _to_canonical_json(basis)
        ][:1]
        self._kept = matches or versions[:1]
        self._outdated = len(versions) > len(self._kept)
        self._next_no = max((version["number"] for version in versions), default=0) + 1
        self._drafted: dict | None = None
        self.rows = self._open(matches[0]) if matches else None
        self.version_no = matches[0]["number"] if matches else None

    def draft(self, df: DataFrame) -> DataFrame:
        """Stage the next version without committing it, and read it back."""
        if self._outdated:
            self._warehouse.notes.write(self._note, {"versions": self._kept})
        folder_index = 1 - self._kept[0]["folder"] if self._kept else 0
        df.write.parquet(self._path(folder_index), "overwrite")
        self._drafted = {
            "number": self._next_no,
            "folder": folder_index,
            "schema": df.schema.simpleString(),
        }
        return self._open(self._drafted)

    def commit(self, basis: object = None) -> None:
        """Commit the staged version as the latest. ``basis`` defaults to the cache key this run started with."""
        version = self._drafted | {
            "basis": _to_canonical_json(self._basis if basis is None else basis)
        }
        self._warehouse.notes.write(self._note, {"versions": [version, *self._kept]})

    def save(self, df: DataFrame, basis: object = None) -> DataFrame:
        """Stage and commit a new version, and return its rows."""
        saved_df = self.draft(df)
        self.commit(basis)
        return saved_df

    @property
    def _note(self) -> str:
        return f"side-{self._name}"

    def _path(self, folder_index: int) -> str:
        return f"{self._warehouse.root}/_side/{self._name}/{folder_index}"

    def _open(self, version: dict) -> DataFrame:
        schema = StructType.fromDDL(version["schema"])
        return self._warehouse.spark.read.schema(schema).parquet(
            self._path(version["folder"])
        )


def _to_canonical_json(basis: object) -> str:
    return json.dumps(basis, default=str, sort_keys=True)
