"""Incremental loads and streams lose and double nothing, wherever they stop and however files arrive."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from starwright import jobs, streaming
from starwright.sources.control import LoadControl
from tests.awkward import generate_edge_case_extracts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_parquet_files,
    deliver,
    write_extracts,
)

STREAMED_TABLES = {
    streaming.stream_fact_sales: ["sale_details"],
    streaming.stream_daily_revenue: ["sale_details"],
    streaming.stream_quality_checks: ["sale_details"],
    streaming.stream_fact_inventory: ["stock_readings"],
    streaming.stream_current_stock: ["stock_readings"],
    streaming.stream_dim_product: ["product_changes"],
    streaming.stream_sales_to_shipments: ["sale_headers", "shipment_orders"],
}


class Stopped(Exception):
    """Stands for a crash."""


@pytest.mark.parametrize(
    "job",
    [
        jobs.retry_late_products,
        jobs.backfill_late_sales,
        jobs.maintain_sales_summary,
    ],
)
def test_a_stop_between_data_and_mark_changes_nothing(
    spark, awkward_dir, settings, monkeypatch, job
):
    record, lost_marks = LoadControl._record, {}

    def stop_once_per_run(control, marks):
        for mark in (mark for mark in marks if mark.run_no):
            if lost_marks.setdefault((mark.table_name, mark.run_no), mark) is mark:
                raise Stopped
            assert mark == lost_marks[mark.table_name, mark.run_no]
        record(control, marks)

    monkeypatch.setattr(LoadControl, "_record", stop_once_per_run)
    result = None
    while result is None:
        with suppress(Stopped):
            result = job(spark, awkward_dir, settings)
    assert lost_marks
    assert_matches_sql(result, job.__name__, awkward_dir)

    stored = list_parquet_files(settings.warehouse_dir)
    job(spark, awkward_dir, settings)
    assert list_parquet_files(settings.warehouse_dir) == stored


def replay_with_more_lines(job, spark, folder, settings, monkeypatch):
    """Stop the last run before its mark, deliver the rest of that run's sale lines, and run again."""
    extracts = generate_edge_case_extracts()
    record = LoadControl._record
    late = [
        line
        for line in extracts["sale_details"]
        if line[5] >= datetime(2025, 4, 1) and line[0] % 2
    ]
    write_extracts(
        folder,
        **{
            **extracts,
            "sale_details": [
                row for row in extracts["sale_details"] if row not in late
            ],
        },
    )

    def stop_in_last_run(control, marks):
        if marks[0].last_load_at == settings.run_times[-1]:
            raise Stopped
        record(control, marks)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(LoadControl, "_record", stop_in_last_run)
        job(spark, folder, settings)
    deliver(folder, "sale_details", late)
    return job(spark, folder, settings)


def test_a_summary_takes_lines_that_arrive_before_the_replay(
    spark, tmp_path, settings, monkeypatch
):
    summary = replay_with_more_lines(
        jobs.maintain_sales_summary, spark, tmp_path / "source", settings, monkeypatch
    )
    assert_matches_sql(summary, "maintain_sales_summary", tmp_path / "source")


@pytest.mark.parametrize("job", [jobs.purge_orphans, jobs.load_facts])
def test_running_again_gives_the_same(spark, awkward_dir, settings, job):
    job(spark, awkward_dir, settings)
    assert_matches_sql(job(spark, awkward_dir, settings), job.__name__, awkward_dir)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_stream_is_indifferent_to_order_batching_and_restarts(
    spark, tmp_path, settings, job
):
    extracts = generate_edge_case_extracts(seed=2)
    chance = random.Random(7)
    shuffled = {
        table: chance.sample(extracts[table], len(extracts[table]))
        for table in STREAMED_TABLES[job]
    }
    source_dir = write_extracts(
        tmp_path / "source",
        **{**extracts, **{t: rows[::3] for t, rows in shuffled.items()}},
    )
    settings = replace(settings, max_files_per_batch=1)

    for third in (1, 2):
        job(spark, source_dir, settings)
        # Without its commit entry, the batch counts as interrupted after its writes and is replayed.
        for entry in Path(settings.warehouse_dir).glob(
            f"_checkpoints/*/commits/*{third - 1}*"
        ):
            entry.unlink()
        for table, rows in shuffled.items():
            deliver(source_dir, table, rows[third::3])
    assert_matches_sql(job(spark, source_dir, settings), job.__name__, source_dir)
    assert (
        len(list(Path(settings.warehouse_dir).glob("_checkpoints/*/commits/[0-9]")))
        == 3
    )


def test_a_polling_stream_takes_files_until_it_is_stopped(spark, tmp_path, settings):
    monday = datetime(2025, 1, 6)
    tuesday = datetime(2025, 1, 7)
    source_dir = write_extracts(
        tmp_path / "source", stock_readings=[(1, 9, 5, monday, monday)]
    )
    polling = replace(settings, trigger_interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            streaming.stream_current_stock, spark, source_dir, polling
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.05)
        (stream,) = spark.streams.active
        try:
            stream.processAllAvailable()
            # A running stream must never see a half-written file, so this one is moved into place.
            deliver(tmp_path, "stock_readings", [(2, 9, 0, tuesday, tuesday)])
            (written,) = (tmp_path / "stock_readings.parquet").iterdir()
            written.rename(Path(source_dir, "stock_readings.parquet", "later.parquet"))
            while stream.isActive and not any(
                progress.batchId for progress in stream.recentProgress
            ):
                stream.processAllAvailable()
        finally:
            stream.stop()
    assert_rows(running.result(), [(9, 2, tuesday, 0, 5, True)])
