"""Check scans, shuffles and skew handling in physical plans when no table can be broadcast."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from starwright import Star, jobs, reports
from tests.shop import SHOP_TABLES
from tests.support import (
    list_parquet_files,
    deliver,
    get_physical_plan,
    new_session,
    write_extracts,
)

UNKNOWN_PRODUCT_ID = 2


def get_shuffle_keys(df):
    """Return the partitioning columns of each hash shuffle in the physical plan."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in shuffles)


def find_scan_node(df, column):
    """Return the physical plan line of the Parquet scan whose first column is `column`."""
    (scan,) = re.findall(rf"FileScan parquet \[{column}#.*", get_physical_plan(df))
    return scan


@pytest.fixture(scope="module")
def eager_to_split(spark):
    return new_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Synthetic multi-file extracts, skewed so that nearly every row has the same sale, product or email."""
    sold_at = datetime(2025, 1, 1)
    source_dir = write_extracts(
        tmp_path_factory.mktemp("hot"),
        products=[(1, *[None] * 4)],
        employees=[(1, *[None] * 5)],
        sale_headers=[(1, sold_at, 1, 1, None)],
        sale_details=[(-1, 1, UNKNOWN_PRODUCT_ID, 1, None, sold_at)],
    )
    for start in range(0, 4000, 1000):
        keys = range(start, start + 1000)
        deliver(
            source_dir,
            "sale_details",
            [(key, 1, 1, 1, Decimal(key), sold_at) for key in keys],
        )
        deliver(
            source_dir,
            "customers",
            [(key, None, "none@example.com", *[None] * 4) for key in keys],
        )
    return source_dir


@pytest.mark.parametrize(
    ("job", "hot_key"),
    [
        (reports.category_growth, "product_id"),
        (reports.employee_ranking, "sale_id"),
        (jobs.orphan_report, "product_id"),
    ],
)
def test_skewed_join_partition_is_split(eager_to_split, hot_dir, job, hot_key):
    result_df = job(eager_to_split, hot_dir)
    result_df.collect()
    assert f"SortMergeJoin(skew=true) [{hot_key}#" in get_physical_plan(result_df)


def test_report_uses_column_pruning_and_predicate_pushdown(eager_to_split, small_dir):
    report_df = reports.sales_time_rollup(eager_to_split, small_dir)
    assert "received_at" not in find_scan_node(report_df, "sale_line_id")
    assert "GreaterThanOrEqual(sold_at,2024-01-01" in find_scan_node(
        report_df, "sale_id"
    )
    assert "ReadSchema: struct<customer_id:bigint>" in find_scan_node(
        report_df, "customer_id"
    )


def test_customer_and_employee_keys_are_validated_before_joining_sale_lines(
    spread_out, small_dir
):
    join_keys = re.findall(
        r"SortMergeJoin \[(\w+)#",
        get_physical_plan(Star(spread_out, small_dir)["fact_sales"]),
    )
    assert join_keys == ["sale_id", "product_id", "employee_id", "customer_id"]


def test_joining_dimension_attributes_adds_no_shuffle(spread_out, small_dir):
    star = Star(spread_out, small_dir)
    enriched_df = star.sales_with(star["dim_product"].select("product_id", "category"))
    assert get_shuffle_keys(enriched_df) == get_shuffle_keys(star["fact_sales"])


def test_fact_shipments_has_one_file_per_month_regardless_of_parallelism(
    spread_out, small_dir, settings, warehouse
):
    jobs.load_fact_shipments(spread_out, small_dir, settings)
    months = [
        path.partition("/")[0]
        for path in list_parquet_files(warehouse.path("fact_shipments"))
    ]
    assert len(months) == len(set(months)) > 12


def test_skewed_destination_join_partition_is_split(eager_to_split, tmp_path):
    orders = [
        (key, *SHOP_TABLES["shipment_orders"][0][1:5], key % 40, None)
        for key in range(4000)
    ]
    shipping_tables = {
        "shipment_orders": orders,
        "shipment_details": [(key, key, "Cali", None) for key in range(4000)],
        "carriers": [(key, *[None] * 4) for key in range(40)],
        "routes": [(key, key, "Bodega", "Cali", 24) for key in range(40)],
    }
    fact_df = Star(
        eager_to_split, write_extracts(tmp_path, **SHOP_TABLES | shipping_tables)
    )["fact_shipments"]
    assert len(fact_df.collect()) == 8000
    assert "SortMergeJoin(skew=true) [destination_key#" in get_physical_plan(fact_df)
