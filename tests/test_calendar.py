"""Tests that extending the calendar keeps existing date keys stable."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from starwright import Star, jobs
from starwright.jobs import calendar
from starwright.model.schema import FACTS
from tests.shop import JULY, MONDAY, SHOP_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    row_multiset,
    run_job,
    list_star_files,
    write_extracts,
)

LAST_DAY = datetime(2029, 1, 1, 10)
BEYOND = datetime(2029, 3, 1)
NEVER = datetime(2099, 1, 1)


def test_extend_calendar_backfills_newly_in_range_facts_after_interruption(
    spark, tmp_path, settings, monkeypatch
):
    orders = [
        (3, 1, MONDAY, "Entregado", BEYOND),
        (4, 1, LAST_DAY, None, None),
        (5, 4, BEYOND, None, BEYOND),
    ]
    future_rows = {
        "sale_headers": [(4, BEYOND, 1, 1, None), (5, NEVER, 1, 1, None)],
        "sale_details": [
            (sale_id + 3, sale_id, 1, 1, Decimal(1), MONDAY) for sale_id in (4, 4, 5)
        ],
        "stock_readings": [(5, 1, 2, BEYOND, MONDAY)],
        "shipment_orders": [(*order[:4], None, 1, order[4]) for order in orders],
        "shipment_details": [
            (order_id, order_id, "Cali", "02") for order_id, *_ in orders
        ],
    }
    extracts = SHOP_TABLES | {
        table: SHOP_TABLES[table] + rows for table, rows in future_rows.items()
    }
    star = Star(spark, write_extracts(tmp_path / "source", **extracts), settings)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(calendar, "_fill_shipments", Mock(side_effect=InterruptedError))
        run_job(jobs.extend_calendar, star)
    assert_matches_sql(
        run_job(jobs.extend_calendar, star), "extend_calendar", star.sources.folder
    )

    star = star.reopened()
    for fact in FACTS:
        stored_df = star[fact.name].drop("loaded_at", "discount")
        assert row_multiset(stored_df) == row_multiset(
            star.plan(fact).select(*stored_df.columns)
        )
    load_times_df = (
        star["fact_shipments"]
        .where("shipment_order_id > 2")
        .select("shipment_order_id", "loaded_at")
        .distinct()
    )
    assert_rows(load_times_df, [(3, settings.as_of), (4, JULY), (5, JULY)])
    files_before = list_star_files(star)
    run_job(jobs.extend_calendar, star)
    assert list_star_files(star) == files_before
