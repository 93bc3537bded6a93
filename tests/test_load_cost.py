"""Jobs shuffle large tables only a few times, even when no dimension can be broadcast."""

from decimal import Decimal

import pytest

from starwright import Star, jobs
from starwright.jobs.publishing import get_published_tables
from starwright.model.schema import FACT_SALES
from tests.shop import MONDAY, SHOP_TABLES
from tests.support import (
    deliver,
    row_multiset,
    count_shuffled_rows,
    run_job,
    write_extracts,
)

NUM_LINES = 5000
UNKNOWN_PRODUCT_ID = 9


@pytest.fixture
def star(spread_out, settings, tmp_path):
    """Shop data with many synthetic lines in the first sale, including a duplicate and two without a known product."""
    product_overrides = {0: UNKNOWN_PRODUCT_ID, 1: None}
    lines = [
        (key, 1, product_overrides.get(key, 1), 1, Decimal(1), MONDAY)
        for key in [*range(NUM_LINES), 2]
    ]
    return Star(
        spread_out,
        write_extracts(tmp_path / "source", **SHOP_TABLES | {"sale_details": lines}),
        settings,
    )


def test_full_load_shuffles_sale_lines_once_to_join_and_once_to_write(star):
    assert (
        NUM_LINES
        < count_shuffled_rows(star.spark, lambda: star.load(FACT_SALES))
        < 2.5 * NUM_LINES
    )
    columns = (
        "sale_line_id",
        "date_key",
        "product_id",
        "customer_id",
        "employee_id",
        "total",
        "month_start",
    )
    assert row_multiset(star["fact_sales"].select(*columns)) == row_multiset(
        star.plan(FACT_SALES).select(*columns)
    )


def test_purge_orphans_shuffles_only_to_load_two_large_fact_tables(star):
    assert (
        NUM_LINES
        < count_shuffled_rows(star.spark, lambda: run_job(jobs.purge_orphans, star))
        < 4.5 * NUM_LINES
    )
    assert star.warehouse.open("unchecked_sales").count() == NUM_LINES - 1


def test_stored_fact_table_is_published_without_shuffle(star):
    sales_df = star.load(FACT_SALES)
    published_tables = get_published_tables(star, "copied_as_stored")
    published_tables.create_database("Sales")
    assert (
        count_shuffled_rows(
            star.spark,
            lambda: published_tables.publish(FACT_SALES, sales_df, arranged=True),
        )
        == 0
    )
    assert (
        count_shuffled_rows(
            star.spark,
            lambda: published_tables.append(FACT_SALES, sales_df, arranged=True),
        )
        == 0
    )
    assert star.spark.table(published_tables.name(FACT_SALES.name)).count() == 2 * (
        NUM_LINES - 2
    )
