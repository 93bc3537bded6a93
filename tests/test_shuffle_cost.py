"""Builds, refreshes and checks avoid unnecessary shuffles, even when no table can be broadcast."""

from datetime import datetime
from decimal import Decimal

import pytest

from starwright import Star
from starwright.jobs.calendar import append_days, backfill_new_days
from starwright.model.schema import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
)
from starwright.operators import sieve
from starwright.operators.frames import literal_table
from tests.shop import JULY, MONDAY, SHOP_TABLES
from tests.support import (
    assert_rows,
    deliver,
    row_multiset,
    count_shuffled_rows,
    write_extracts,
)

NUM_ROWS = 5000
IDS = range(NUM_ROWS)


def make_sale_line(key, sale_id, product_id=1):
    return key, sale_id, product_id, 1, Decimal(key), MONDAY


@pytest.fixture
def star(spread_out, settings, tmp_path):
    """Shop data with many synthetic products and customers, plus a stock reading and a shipped sale for each."""
    tables = {
        "products": [
            (key, f"Mesa {key}", None, "muebles", Decimal(1000)) for key in IDS
        ],
        "customers": [(key, f"Ana {key}", *[None] * 5) for key in IDS],
        "sale_headers": [(key, MONDAY, key, 1, None) for key in IDS],
        "sale_details": [make_sale_line(key, key, key) for key in IDS],
        "stock_readings": [(key, key, 5, MONDAY, MONDAY) for key in IDS],
        "shipment_orders": [(key, key, MONDAY, None, None, 1, None) for key in IDS],
        "shipment_details": [(key, key, "Cali", None) for key in IDS],
    }
    return Star(
        spread_out,
        write_extracts(tmp_path / "source", **SHOP_TABLES | tables),
        settings,
    )


def measure_shuffle_ratio(star, action):
    """Run `action` and return its shuffled row count as a multiple of NUM_ROWS, along with its result."""
    results = []
    return (
        count_shuffled_rows(star.spark, lambda: results.append(action())) / NUM_ROWS,
        results[0],
    )


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_anti_join_ids_matches_left_anti_join(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    ids = [None, -(2**63), 2**63 - 1, 2**40, 2**41, 7, *range(-130, 130)]
    df = literal_table(spark, enumerate(ids), "row_no int, id bigint").select(
        "id", "row_no"
    )
    known_ids_df = literal_table(
        spark, zip([None, 2**40, 0, 0, *range(-200, 200, 3)]), "id bigint"
    )
    assert row_multiset(sieve.anti_join_ids(df, known_ids_df)) == row_multiset(
        df.join(known_ids_df, "id", "left_anti")
    )


def test_backfill_new_days_does_not_shuffle_unaffected_sale_lines(
    spread_out, settings, tmp_path
):
    headers = [
        (key, MONDAY if key % 50 else datetime(2029, 3, 1), 1, 1, None) for key in IDS
    ]
    sales_tables = {
        "sale_headers": headers,
        "sale_details": [make_sale_line(key, key) for key in [*IDS, 0]],
    }
    star = Star(
        spread_out,
        write_extracts(tmp_path / "source", **SHOP_TABLES | sales_tables),
        settings,
    ).pinned()
    star.load(FACT_SALES)
    star = star.reopened(as_of=JULY, calendar_as_of=None)
    append_days(star)
    assert measure_shuffle_ratio(star, lambda: backfill_new_days(star))[0] < 0.3
    assert star[FACT_SALES.name].count() == NUM_ROWS


@pytest.mark.parametrize(
    "fact", [FACT_SALES, FACT_SHIPMENTS], ids=lambda fact: fact.name
)
def test_writing_joined_fact_table_adds_no_shuffle(star, fact):
    star.load(DIM_LOCATION)
    join_ratio, _ = measure_shuffle_ratio(
        star, lambda: star.load_plan(fact).write.save(format="noop", mode="append")
    )
    load_ratio, stored_df = measure_shuffle_ratio(star, lambda: star.load(fact))
    assert load_ratio < join_ratio + 0.1
    assert stored_df.count() == NUM_ROWS


def test_bucketed_dimension_is_loaded_without_shuffle(star):
    shuffle_ratio, stored_df = measure_shuffle_ratio(
        star, lambda: star.load(DIM_CUSTOMER, cleanse=True)
    )
    assert shuffle_ratio < 0.1
    assert (stored_df.count(), len(stored_df.inputFiles())) == (
        NUM_ROWS,
        DIM_CUSTOMER.buckets,
    )


@pytest.fixture
def stocked(spread_out, settings, tmp_path):
    """Shop data with many synthetic stock readings, including a duplicate and two without a known product."""
    readings = [
        (key, {0: None, 1: 9}.get(key, 1), 5, MONDAY, MONDAY) for key in [*IDS, 2]
    ]
    return Star(
        spread_out,
        write_extracts(
            tmp_path / "source", **SHOP_TABLES | {"stock_readings": readings}
        ),
        settings,
    )


def test_product_key_validation_does_not_shuffle_stock_readings(stocked):
    shuffle_ratio, rows = measure_shuffle_ratio(
        stocked, stocked.load_plan(FACT_INVENTORY).collect
    )
    assert shuffle_ratio < 1.5
    assert sorted(row.inventory_id for row in rows) == list(IDS[2:])


def test_full_load_shuffles_stock_readings_only_to_deduplicate(stocked):
    shuffle_ratio, stored_df = measure_shuffle_ratio(
        stocked, lambda: stocked.load(FACT_INVENTORY)
    )
    assert shuffle_ratio < 1.5
    assert_rows(stored_df.select("inventory_id"), zip(IDS[2:]))
