"""Tests for warehouse write operations and the rows and partitions they affect."""

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starwright.model.specs import (
    DATE,
    INT,
    LOAD_TIME,
    TEXT,
    TIMESTAMP,
    Field,
    TableSpec,
)
from starwright.operators.changes import apply_increment
from starwright.operators.frames import conform_to_schema, literal_table
from tests.support import assert_rows, list_parquet_files, new_session

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
COUNTS = TableSpec(
    "counts",
    "Counts.",
    (Field("id", INT), Field("n", INT), Field("month", DATE)),
    key=("id",),
    partition_by=("month",),
)
STORED_ROWS = [(1, 10, JANUARY), (2, -1, FEBRUARY), (3, 30, FEBRUARY), (4, 40, None)]


@pytest.fixture
def counts(spark):
    return partial(literal_table, spark, schema=COUNTS.schema)


@pytest.fixture
def january_untouched(warehouse, counts):
    """Seed the table, then assert on teardown that the January partition's files are unchanged."""
    warehouse.replace(COUNTS, counts(STORED_ROWS))
    partition_path = f"{warehouse.path('counts')}/month={JANUARY}"
    files_before = list_parquet_files(partition_path)
    yield
    assert list_parquet_files(partition_path) == files_before != set()


def test_append_new_skips_existing_keys(warehouse, counts, january_untouched):
    for _ in range(2):
        warehouse.append_new(
            COUNTS, counts([(1, 0, JANUARY), (4, 0, None), (5, 50, FEBRUARY)])
        )
    assert_rows(warehouse.read(COUNTS), [*STORED_ROWS, (5, 50, FEBRUARY)])


def test_merge_rewrites_only_partitions_in_batch(warehouse, counts, january_untouched):
    warehouse.merge(
        COUNTS,
        counts([(2, 20, FEBRUARY), (5, 50, None)]),
        partial(apply_increment, key="id"),
    )
    assert_rows(
        warehouse.read(COUNTS),
        [STORED_ROWS[0], (2, 20, FEBRUARY), *STORED_ROWS[2:], (5, 50, None)],
    )


def test_update_rewrites_only_changed_partitions(warehouse, january_untouched):
    def apply_abs(df):
        return df.withColumn("n", F.abs("n"))

    assert warehouse.update(COUNTS, ["n"], apply_abs) == {"n": 1}
    assert warehouse.update(COUNTS, ["n"], apply_abs) == {"n": 0}
    assert_rows(
        warehouse.read(COUNTS), [STORED_ROWS[0], (2, 1, FEBRUARY), *STORED_ROWS[2:]]
    )


@pytest.mark.parametrize("doomed", [[2], [2, 3], [3, 4]])
def test_delete_removes_some_or_all_rows_in_partition(
    warehouse, january_untouched, doomed
):
    assert warehouse.delete(
        COUNTS, lambda df, flag_col: df.withColumn(flag_col, col("id").isin(doomed))
    ) == len(doomed)
    assert_rows(
        warehouse.read(COUNTS), [row for row in STORED_ROWS if row[0] not in doomed]
    )


def test_failed_merge_leaves_table_unchanged(warehouse, counts, january_untouched):
    def merge_with_error(existing_df, batch_df):
        return existing_df.withColumn(
            "n", expr("if(id = 3, raise_error('disk full'), 0)")
        )

    with pytest.raises(Exception, match="disk full"):
        warehouse.merge(COUNTS, counts([(2, 0, FEBRUARY)]), merge_with_error)
    assert_rows(warehouse.read(COUNTS), STORED_ROWS)


@pytest.mark.parametrize(
    "spec",
    [COUNTS, COUNTS.variant("unpartitioned", partition_by=())],
    ids=lambda spec: spec.name,
)
def test_replace_overwrites_table_only_when_write_succeeds(warehouse, counts, spec):
    warehouse.replace(spec, counts(STORED_ROWS))
    failing_df = warehouse.read(spec).withColumn(
        "n", expr("if(id = 3, raise_error('disk full'), 0)")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(spec, failing_df)
    assert_rows(warehouse.read(spec), STORED_ROWS)
    assert_rows(
        warehouse.replace(spec, counts([(5, 50, FEBRUARY)])), [(5, 50, FEBRUARY)]
    )


def test_append_does_not_commit_stale_temporary_files(
    warehouse, counts, january_untouched
):
    table_path = Path(warehouse.path("counts"))
    stale_dir = (
        table_path / "_temporary" / "0" / "task_1_0001_m_000000" / f"month={JANUARY}"
    )
    stale_dir.mkdir(parents=True)
    shutil.copy(
        next(table_path.glob(f"month={JANUARY}/*.parquet")),
        stale_dir / "part-leftover.parquet",
    )
    warehouse.append(COUNTS, counts([(5, 50, FEBRUARY)]))
    assert_rows(warehouse.read(COUNTS), [*STORED_ROWS, (5, 50, FEBRUARY)])


def test_replace_with_empty_input_writes_readable_empty_table(spark, warehouse, counts):
    warehouse.replace(COUNTS, counts(STORED_ROWS))
    assert warehouse.replace(COUNTS, counts([])).isEmpty()
    assert spark.read.parquet(warehouse.path("counts")).columns == COUNTS.columns
    assert not warehouse.create(COUNTS)


def test_save_screened_either_accepts_or_rejects_each_row(warehouse, counts):
    assert_rows(
        warehouse.save_screened(
            "screened", counts(STORED_ROWS), col("month") > JANUARY
        ),
        STORED_ROWS[1:3],
    )
    assert_rows(
        warehouse.open("screened").where("verdict = 'accepted'").drop("verdict"),
        [STORED_ROWS[0], STORED_ROWS[3]],
    )


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, counts, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.save(name, counts(STORED_ROWS))


def test_conform_fills_missing_columns_and_preserves_explicit_nulls(spark):
    fields = (
        Field("id", INT),
        Field("a", TEXT, default="x"),
        Field("b", TEXT, default="y"),
        Field("c", TEXT),
    )
    spec = TableSpec(
        "t", "", (*fields, Field("at", TIMESTAMP, default=LOAD_TIME)), key=("id",)
    )
    df = literal_table(spark, [(None, 1, True)], "a string, id bigint, extra boolean")
    assert_rows(
        conform_to_schema(df, spec, datetime(2025, 1, 1)),
        [(1, None, "y", None, datetime(2025, 1, 1))],
    )


def test_conform_fails_on_overflow_even_without_ansi_mode(spark):
    non_ansi_spark = new_session(spark, {"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="OVERFLOW"):
        conform_to_schema(
            non_ansi_spark.range(2**31, 2**31 + 1), COUNTS, datetime(2025, 1, 1)
        ).collect()


def test_spec_rejects_undeclared_partition_column():
    with pytest.raises(ValueError, match="no column day"):
        COUNTS.variant("by_day", partition_by=("day",))
