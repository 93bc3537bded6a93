"""Metadata files and side tables retain their last complete state when a write is interrupted at any point."""

from pathlib import Path

import pytest

from starwright.sources import notes
from starwright.sources.notes import CorruptMetadataError, MetadataStore
from starwright.sources.side_tables import SideTable
from tests.support import collect_column


def test_metadata_writes_are_atomic_across_repeated_interruptions(
    spark, tmp_path, monkeypatch
):
    store = MetadataStore(spark, str(tmp_path))
    original_write_file = notes.write_file

    def simulate_interrupted_write(version, successful_writes):
        def write_or_fail(session, path, content):
            if not remaining_writes:
                Path(path).write_bytes(content[:3])
                raise InterruptedError
            remaining_writes.pop()
            original_write_file(session, path, content)

        remaining_writes = [True] * successful_writes
        monkeypatch.setattr(notes, "write_file", write_or_fail)
        with pytest.raises(InterruptedError):
            store.write("state", {"version": version})
        return store.read("state").get("version")

    assert [
        simulate_interrupted_write(*attempt)
        for attempt in enumerate((0, 1, 0, 1, 0, 1))
    ] == [None, 1, 1, 3, 3, 5]


def test_truncated_metadata_never_falls_back_to_defaults(spark, tmp_path):
    store = MetadataStore(spark, str(tmp_path))
    store.write("state", {"loaded": False})
    (tmp_path / "state.json").write_bytes(b"")
    assert store.read("state") == {"loaded": False}
    (tmp_path / "state.spare").write_bytes(b"")
    with pytest.raises(CorruptMetadataError):
        store.read("state")


def test_side_table_returns_only_committed_data_for_its_base_version(spark, warehouse):
    def read_latest_ids(base_version, **options):
        df = SideTable(warehouse, "numbers", base_version, **options).rows
        return df and collect_column(df, "id")

    for version in (1, 2):
        SideTable(warehouse, "numbers", version).save(spark.range(version, version + 1))
    assert (
        read_latest_ids(1),
        read_latest_ids(1, or_earlier=True),
        read_latest_ids(2),
    ) == (None, [1], [2])
    SideTable(warehouse, "numbers", 2).draft(spark.range(3, 4))
    assert (read_latest_ids(1, or_earlier=True), read_latest_ids(2)) == (None, [2])
