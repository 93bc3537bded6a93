"""Point lookups of the full history of individual customers and products, avoiding full fact table scans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from starwright.functions.measures import sum_amounts, row_count
from starwright.model.schema import (
    FACT_AMOUNT_COLUMNS,
    FACT_DATE_KEYS,
    FACT_SALES,
    FACTS,
)
from starwright.model.specs import TableSpec
from starwright.operators.frames import union_all
from starwright.operators.grouping import first_per_key
from starwright.plans.star import Star
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings

LATEST_SALES_LIMIT = 5


def lookup_facts_by_ids(
    star: Star, fact: TableSpec, column: str, ids: Iterable[int]
) -> DataFrame:
    """Return the fact rows whose lookup column matches one of the given ids.

    The IN filter is pushed down to Parquet and checked against each row group's statistics and Bloom filter. Results
    don't depend on the file layout, but ``cluster_facts`` restores lookup performance after many loads.
    """
    return star[fact.name].where(col(column).isin(sorted(set(ids))))


def lookup_member_facts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    customer_ids: tuple[int, ...] = (),
    product_ids: tuple[int, ...] = (),
) -> DataFrame:
    """List each sale line, inventory reading and shipment of the given customers and products, with date and amount.

    If no ids are given, they default to those on the first line of each of the five latest sales. Any fact table
    that isn't stored yet is first loaded with a clustered layout.
    """
    star = Star(spark, source_dir, settings).pinned()

    def load_clustered(fact: TableSpec) -> None:
        star.store(fact, star.load_plan(fact), clustered=True)

    run_in_parallel(
        spark,
        [
            partial(load_clustered, fact)
            for fact in FACTS
            if not star.warehouse.is_loaded(fact.name)
        ],
    )
    if not customer_ids and not product_ids:
        customer_ids, product_ids = _get_latest_sales_member_ids(star)
    return union_all(
        _summarize_member_history(star, fact, entity, ids)
        for entity, ids in (("customer", customer_ids), ("product", product_ids))
        for fact in FACTS
        if f"{entity}_id" in fact.lookup_by
    )


def _summarize_member_history(
    star: Star, fact: TableSpec, entity: str, ids: Iterable[int]
) -> DataFrame:
    group_cols = (
        lit(entity).alias("lookup_by"),
        col(f"{entity}_id").alias("member_id"),
        lit(fact.name).alias("table_name"),
        col(fact.key[0]).alias("source_id"),
        star.calendar.day(FACT_DATE_KEYS[fact.name]).alias("fact_date"),
    )
    df = lookup_facts_by_ids(star, fact, f"{entity}_id", ids)
    return df.groupBy(*group_cols).agg(
        row_count("fact_rows"),
        sum_amounts(FACT_AMOUNT_COLUMNS[fact.name]).alias("amount"),
    )


def _get_latest_sales_member_ids(star: Star) -> tuple[tuple[int, ...], tuple[int, ...]]:
    sales_df = star[FACT_SALES.name].select(
        "sale_id", "sale_line_id", "customer_id", "product_id"
    )
    latest_sales = (
        sales_df.select("sale_id")
        .distinct()
        .orderBy(desc("sale_id"))
        .take(LATEST_SALES_LIMIT)
    )
    lines_df = sales_df.where(
        col("sale_id").isin([sale.sale_id for sale in latest_sales])
    )
    first_lines = first_per_key(lines_df, ["sale_id"], ["sale_line_id"]).collect()
    return tuple(line.customer_id for line in first_lines), tuple(
        line.product_id for line in first_lines
    )
