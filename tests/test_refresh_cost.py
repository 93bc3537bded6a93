"""An incremental refresh reads only new or affected files and produces the same result as a full load."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starwright import Star, jobs
from tests.shop import MONDAY, SHOP_TABLES
from tests.support import (
    assert_rows,
    deliver,
    run_job,
    corrupt_parquet_data,
    write_extracts,
)

AUGUST = datetime(2025, 8, 1)
DELIVERED_ORDER = SHOP_TABLES["shipment_orders"][0]


def make_sale_line(key, received_at=MONDAY):
    return key, key, 1, 1, Decimal(1), received_at


def make_shipment_order(key, carrier_id=1):
    return key, key, *DELIVERED_ORDER[2:5], carrier_id, DELIVERED_ORDER[6]


def make_shipped_sale(key, city):
    return {
        "sale_headers": [(key, MONDAY, 1, 1, None)],
        "sale_details": [make_sale_line(key)],
        "stock_readings": [(key, 1, 5, MONDAY, MONDAY)],
        "shipment_orders": [make_shipment_order(key)],
        "shipment_details": [(key, key, city, "02")],
    }


def test_sync_staged_copies_skips_already_processed_files(spark, settings, tmp_path):
    star = Star(
        spark,
        write_extracts(tmp_path / "source", **make_shipped_sale(10_000, "Cali")),
        settings,
    )
    run_job(jobs.sync_staged_copies, star)
    for path in Path(star.sources.folder).glob("s[ah]*.parquet/part-0.parquet"):
        corrupt_parquet_data(path)
    deliver(star.sources.folder, "sale_details", [make_sale_line(50_000)])
    assert_rows(
        run_job(jobs.sync_staged_copies, star), [("sale_details", 5, 0, 1, 1, 0, 0)]
    )
