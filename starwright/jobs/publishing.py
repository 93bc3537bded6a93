"""Publish the star schema as catalog tables so that users can query it with SQL from their own sessions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from starwright.model.schema import (
    FACT_AMOUNT_COLUMNS,
    FACT_DATE_KEYS,
    FACTS,
    STAR_TABLES,
)
from starwright.operators.frames import literal_table
from starwright.plans.star import Star
from starwright.session import run_in_parallel, clone_session
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.named_tables import CatalogTables

CONTROL_TOTAL_COLUMNS = {"dim_product": "price", **FACT_AMOUNT_COLUMNS}


def get_published_tables(star: Star, database: str) -> CatalogTables:
    """Return the star's published catalog tables. They are copies, so changing them doesn't affect the warehouse."""
    return CatalogTables(star.spark, database, f"{star.warehouse.root}/_published")


def publish(
    star: Star, database: str, only: Mapping[str, Column] | None = None
) -> CatalogTables:
    """Publish all eleven stored tables, overwriting earlier versions. ``only`` maps table names to row filters."""
    catalog = get_published_tables(star, database)
    catalog.create_database("The retail star schema")
    dfs = {
        table: star.stored(table).where((only or {}).get(table, lit(True)))
        for table in STAR_TABLES
    }
    publish_args = (
        (spec, dfs[table], star.warehouse.is_loaded(table))
        for table, spec in STAR_TABLES.items()
    )
    run_in_parallel(
        star.spark, [partial(catalog.publish, *args) for args in publish_args]
    )
    return catalog


def publish_named_tables(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    database: str = "",
    append_from: date = date(2025, 4, 1),
) -> DataFrame:
    """Publish the star schema to a Spark catalog database, named after the warehouse directory by default.

    Facts dated before ``append_from`` are published first, and the rest are appended by name, as in an incremental
    load. Returns each table's row counts before and after the append, its key range and its control total, all
    queried through the catalog from a new session.
    """
    star = Star(spark, source_dir, settings).built()
    database = database or re.sub(
        r"\W", "_", star.warehouse.root.rpartition("/")[-1], flags=re.ASCII
    )
    initial_filters = {
        fact: (star.calendar.day(date_key) < lit(append_from)).eqNullSafe(True)
        for fact, date_key in FACT_DATE_KEYS.items()
    }
    catalog = publish(star, database, only=initial_filters)
    counts_before = {
        row.table_name: row.row_count for row in _query_control_totals(catalog)
    }
    append_dfs = {
        fact: star.stored(fact.name).where(~initial_filters[fact.name])
        for fact in FACTS
    }
    run_in_parallel(
        spark,
        [partial(catalog.append, *item, arranged=True) for item in append_dfs.items()],
    )
    return literal_table(
        spark,
        [
            (table, counts_before[table], *metrics)
            for table, *metrics in _query_control_totals(catalog)
        ],
        "table_name string, rows_before bigint, row_count bigint, min_key bigint, max_key bigint,"
        " control_total decimal(38,2)",
    )


def _query_control_totals(catalog: CatalogTables) -> list[Row]:
    queries = (
        f"""SELECT '{table}' AS table_name, count(*) AS row_count, bigint(min({spec.key[0]})),
                   bigint(max({spec.key[0]})), sum(CAST({CONTROL_TOTAL_COLUMNS.get(table, "NULL")} AS decimal(38,2)))
            FROM {catalog.name(table)}"""
        for table, spec in STAR_TABLES.items()
    )
    return clone_session(catalog.spark).sql(" UNION ALL ".join(queries)).collect()
