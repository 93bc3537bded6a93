"""Consecutive jobs on a persistent warehouse neither lose rows nor revert each other's changes."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from starwright import Star, jobs, streaming
from starwright.streaming import runner
from tests.shop import SHOP_TABLES
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    deliver,
    run_job,
    collect_column,
    write_extracts,
)

AUGUST = datetime(2025, 8, 1)
SEPTEMBER = datetime(2025, 9, 1)


def get_sale_line_ids(star):
    return sorted(collect_column(star["fact_sales"], "sale_line_id"))


def test_table_loaded_from_empty_source_counts_as_loaded(
    spark, empty_dir, shop_dir, settings
):
    jobs.load_dim_product(spark, empty_dir, settings)
    assert Star(spark, shop_dir, settings)["dim_product"].isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_dim_product, "product_changes"),
        (streaming.stream_current_stock, "stock_readings"),
    ],
)
def test_micro_batch_preserves_existing_files_until_compaction(
    spark, tmp_path, settings, monkeypatch, job, table
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    source_dir = write_extracts(
        tmp_path / "source", **{**SHOP_TABLES, table: SHOP_TABLES[table][:1]}
    )
    files_by_run = []
    for rows in (SHOP_TABLES[table][1:], SHOP_TABLES[table], []):
        assert_matches_sql(job(spark, source_dir, settings), job.__name__, source_dir)
        files_by_run.append(list_parquet_files(settings.warehouse_dir))
        deliver(source_dir, table, rows)
    assert files_by_run[0] < files_by_run[1] and files_by_run[1].isdisjoint(
        files_by_run[2]
    )
