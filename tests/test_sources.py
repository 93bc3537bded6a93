"""Tests for source extracts, scratch storage, settings and the CLI."""

import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from starwright import Settings, jobs, streaming
from starwright.cli import main
from starwright.model.extracts import EXTRACTS
from starwright.sources import scratch
from starwright.sources.extracts import FORMAT_OPTIONS, SchemaMismatch, Sources
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    row_multiset,
    new_session,
    collect_column,
    write_extracts,
)

# By default, Spark trims whitespace and truncates timestamps to milliseconds when writing text formats.
LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_source_formats_return_identical_rows(
    spark, awkward_dir, tmp_path, file_format
):
    tables = ["customers", "product_changes"]
    original = Sources(spark, awkward_dir)
    converted = Sources(spark, tmp_path, file_format)
    for table in tables:
        writer = original.raw(table).write.options(
            **LOSSLESS_WRITE_OPTIONS, **FORMAT_OPTIONS[file_format]
        )
        writer.save(f"{tmp_path}/{table}.{file_format}", file_format)
        assert row_multiset(converted[table]) == row_multiset(original[table])
    converted.verify(tables)


def test_reads_extracts_from_catalog_tables(spark, awkward_dir, tmp_path):
    spark.sql(f"CREATE DATABASE orders LOCATION '{tmp_path}'")
    for table in ("products", "stock_readings"):
        spark.catalog.createTable(f"orders.{table}", f"{awkward_dir}/{table}.parquet")
    for job in (jobs.load_fact_inventory, streaming.stream_fact_inventory):
        assert_matches_sql(
            job(spark, "orders", Settings(source_format="table")),
            job.__name__,
            awkward_dir,
        )


@pytest.mark.parametrize("job", [jobs.stage_source_tables, jobs.load_fact_shipments])
def test_load_fails_on_missing_column_or_type_mismatch(
    spark, tmp_path, settings, warehouse, job
):
    source_dir = write_extracts(tmp_path / "source")
    routes_df = spark.sql(
        "SELECT 1L AS route_id, '1' AS carrier_id, 'a' AS origin, 'b' AS destination"
    )
    routes_df.write.parquet(f"{source_dir}/routes.parquet", "overwrite")
    with pytest.raises(
        SchemaMismatch,
        match="carrier_id is string, not bigint; routes.estimated_hours is missing",
    ):
        job(spark, source_dir, settings)
    assert warehouse.table_names() == []


def test_restaging_overwrites_tables_and_sets_loaded_at(
    spark, awkward_dir, settings, warehouse
):
    first_run_rows = row_multiset(
        jobs.stage_source_tables(spark, awkward_dir, settings)
    )
    assert (
        row_multiset(jobs.stage_source_tables(spark, awkward_dir, settings))
        == first_run_rows
    )
    assert warehouse.table_names() == sorted(f"staged_{table}" for table in EXTRACTS)
    assert set(collect_column(warehouse.open("staged_routes"), "loaded_at")) == {
        settings.as_of
    }


def test_scratch_staged_writes_to_shared_folder_and_cleans_up(spark, tmp_path):
    session = new_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.SHARED_FOLDER_OPTION, str(tmp_path))
    with scratch.staged(session.range(3)) as df:
        assert df.count() == 3 and list_parquet_files(tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_scratch_passes_retains_only_latest_iteration(spark, tmp_path):
    session = new_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.SHARED_FOLDER_OPTION, str(tmp_path))
    with scratch.passes() as materialize:
        df = materialize(materialize(materialize(session.range(3)).where("id > 0")))
        assert df.count() == 2 and len(list(tmp_path.iterdir())) == 1
    assert list(tmp_path.iterdir()) == []


def test_local_mode_does_not_require_shared_folder(small_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "starwright",
        "load_dim_supplier",
        "--source",
        small_dir,
        "--master",
        "local[1]",
    ]
    env_without_spark_defaults = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=env_without_spark_defaults,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "PR-" in result.stdout, result.stderr


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "run_times",
    [
        (),
        (datetime(2025, 2, 1), datetime(2025, 1, 1)),
        (datetime(2025, 1, 1, tzinfo=UTC),),
    ],
)
def test_settings_rejects_empty_unsorted_or_timezone_aware_run_times(run_times):
    with pytest.raises(ValueError):
        Settings(run_times=run_times)


def test_cli_writes_tables_to_warehouse(spark, small_dir, tmp_path, capsys):
    main(
        [
            "load_dim_supplier",
            "--source",
            small_dir,
            "--warehouse",
            str(tmp_path),
            "--as-of",
            "2026-03-04T05:06",
        ]
    )
    assert "2026-03-04 05:06:00" in capsys.readouterr().out
    assert list_parquet_files(Path(tmp_path, "dim_supplier"))
