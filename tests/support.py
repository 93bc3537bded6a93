"""Helpers for writing small extracts and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from starwright.model.extracts import SOURCE_TABLES
from starwright.model.schema import STAR_TABLES
from starwright.statements import duckdb_sql


def new_session(spark, options):
    session = spark.newSession()
    for option, value in options.items():
        session.conf.set(option, value)
    return session


def deliver(folder, table, rows):
    """Append rows, given as tuples in column order, to a source table as a new Parquet file."""
    spec = SOURCE_TABLES[table]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(spec.schema)),
        table_dir / f"part-{part_number}.parquet",
    )


def write_extracts(folder, **tables):
    """Write all extracts and snapshots, leaving unspecified tables empty."""
    for table in SOURCE_TABLES:
        deliver(folder, table, tables.get(table, []))
    return str(folder)


def open_database(source_dir):
    conn = duckdb.connect(config={"threads": 2})
    for table in SOURCE_TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        conn.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def query(source_dir, sql):
    with open_database(source_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(result_df, statement_name, source_dir):
    """Assert that a DataFrame has the same schema and rows as the named SQL statement run in DuckDB."""
    with open_database(source_dir) as conn:
        conn.register("actual", result_df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {duckdb_sql(statement_name)}")
        actual_schema, expected_schema = (
            [column[:2] for column in conn.sql(f"DESCRIBE {table}").fetchall()]
            for table in ("actual", "expected")
        )
        assert actual_schema == expected_schema

        sort_columns = ", ".join(
            name for name, dtype in actual_schema if dtype != "DOUBLE"
        )
        actual = conn.sql(f"FROM actual ORDER BY {sort_columns}").fetchall()
        expected = conn.sql(f"FROM expected ORDER BY {sort_columns}").fetchall()
    assert actual == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def row_multiset(df):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    assert row_multiset(df) == Counter(expected)


def collect_column(df, column):
    """Collect one column as a list, preserving row order."""
    return [value for (value,) in df.select(column).collect()]


def list_parquet_files(folder):
    """Return the relative paths of all Parquet files under a folder.

    Spark generates unique file names on each write, so a rewrite changes the result.
    """
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def run_job(job, star, **overrides):
    """Run a job against a Star's sources and warehouse, with optional settings overrides."""
    return job(star.spark, star.sources.folder, replace(star.settings, **overrides))


def list_star_files(star):
    return {
        table: list_parquet_files(star.warehouse.path(table)) for table in STAR_TABLES
    }


def corrupt_parquet_data(path):
    """Zero out a Parquet file's data, preserving its footer, size and mtime, so scans fail unless they skip the data."""
    content = Path(path).read_bytes()
    mtime_ns = Path(path).stat().st_mtime_ns
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    Path(path).write_bytes(
        content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
    )
    Path(path).with_name(f".{Path(path).name}.crc").unlink(missing_ok=True)
    os.utime(path, ns=(mtime_ns, mtime_ns))


def get_physical_plan(df):
    """Return the physical plan as a string. After an action on the DataFrame, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of the last Parquet write to each directory within the block, keyed by directory name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[Path(path).name] = get_physical_plan(writer._df)
        return original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def count_shuffled_rows(spark, action):
    """Run an action and return the total number of shuffle records written by its Spark jobs."""
    sc, job_group = spark.sparkContext, str(uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
