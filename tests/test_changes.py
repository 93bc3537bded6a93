"""Tests for change detection, SCD Type 2 history and running totals."""

from datetime import datetime

from starwright.operators.changes import (
    accumulate,
    detect_changes,
    scd2_initial_versions,
    scd2_new_versions,
    scd2_merge,
)
from starwright.operators.frames import literal_table
from tests.support import assert_rows, row_multiset

MEMBER_SCHEMA = "id int, name string"
APRIL = datetime(2025, 4, 1)
JULY = datetime(2025, 7, 1)


def test_detect_changes_ignores_case_and_nulls_unless_exact(spark):
    stored_df = literal_table(
        spark, [(1, "a"), (2, None), (3, "c"), (4, None), (6, "gone")], MEMBER_SCHEMA
    )
    snapshot_df = literal_table(
        spark, [(1, "A "), (2, "b"), (3, "ç"), (4, None), (5, None)], MEMBER_SCHEMA
    )
    expected_loose_changes = [(3, "ç", "ACTUALIZADO"), (5, None, "NUEVO")]
    assert_rows(
        detect_changes(snapshot_df, stored_df, "id", ["name"], exact=False),
        expected_loose_changes,
    )
    assert_rows(
        detect_changes(snapshot_df, stored_df, "id", ["name"]),
        [(1, "A ", "ACTUALIZADO"), (2, "b", "ACTUALIZADO"), *expected_loose_changes],
    )


def test_scd2_merge_leaves_no_gaps_and_is_idempotent(spark):
    history_df = scd2_initial_versions(
        literal_table(spark, [(1, "a"), (2, "b")], MEMBER_SCHEMA)
    )
    for effective_at, snapshot in (
        (APRIL, [(1, None), (2, "b")]),
        (JULY, [(1, "a"), (3, "c")]),
    ):
        new_versions_df = scd2_new_versions(
            history_df,
            literal_table(spark, snapshot, MEMBER_SCHEMA),
            "id",
            ["name"],
            effective_at,
        )
        history_df = scd2_merge(history_df, new_versions_df, "id")
    assert_rows(
        history_df,
        [
            (1, "a", 1, None, APRIL, False),
            (1, None, 2, APRIL, JULY, False),
            (1, "a", 3, JULY, None, True),
            (2, "b", 1, None, None, True),
            (3, "c", 1, JULY, None, True),
        ],
    )
    assert row_multiset(scd2_merge(history_df, new_versions_df, "id")) == row_multiset(
        history_df
    )


def test_replayed_batch_replaces_its_contribution_to_totals(spark):
    totals_df = literal_table(
        spark,
        [],
        "key int, units bigint, earlier struct<units: bigint>, last_batch int",
    )
    batches = [
        (1, [(1, 10), (2, None), (None, 5)]),
        (2, [(1, 1), (None, None)]),
        (2, [(1, 2), (None, 1), (3, 7)]),
        (1, [(1, 10), (2, None), (None, 5)]),
    ]
    for batch_id, rows in batches:
        totals_df = accumulate(
            totals_df,
            literal_table(spark, rows, "key int, units bigint"),
            ["key"],
            batch_id,
        )
    assert_rows(
        totals_df.select("key", "units", "last_batch"),
        [(1, 12, 2), (2, None, 1), (3, 7, 2), (None, 6, 2)],
    )
