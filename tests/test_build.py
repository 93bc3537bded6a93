"""Tests for the full build, its storage layout, and the jobs that run on the persisted warehouse."""

import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwright import jobs
from starwright.model.schema import FACT_SALES
from tests.support import assert_matches_sql, get_physical_plan


def run_job(job, star, **options):
    return job(star.spark, star.sources.folder, star.settings, **options)


@pytest.mark.parametrize("job", [jobs.write_clustered_sales, jobs.cluster_facts])
def test_sales_are_partitioned_by_month_and_sorted_by_product_and_customer(
    spread_out, small_dir, settings, warehouse, job
):
    job(spread_out, small_dir, settings)
    files = list(Path(warehouse.path("fact_sales")).glob("month_start=*/*.parquet"))
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        assert {f"month_start={row['sold_at']:%Y-%m}-01" for row in rows} == {
            file.parent.name
        }
        assert rows == sorted(
            rows, key=lambda row: (row["product_id"], row["customer_id"])
        )

    sales_df = warehouse.read(FACT_SALES)
    partition_filters = get_physical_plan(
        sales_df.where(sales_df.month_start == date(2024, 3, 1))
    ).split("PartitionFilters")[1]
    assert "2024-03-01" in partition_filters.split("PushedFilters")[0]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_export_preserves_text_in_each_format(spread_out, awkward_dir, file_format):
    exported_df = jobs.export_sales_flat(
        spread_out, awkward_dir, file_format=file_format
    )
    assert_matches_sql(exported_df, "export_sales_flat", awkward_dir)
