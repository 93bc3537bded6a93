"""Extend the calendar of an existing warehouse. The start date is fixed, so date keys remain stable."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from starwright.functions.dates import Calendar, add_hours, timestamp_ntz_literal
from starwright.model.schema import (
    DIM_DATE,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    FACTS,
    STAR_TABLES,
)
from starwright.model.specs import TableSpec
from starwright.operators.frames import conform_to_schema, union_all
from starwright.operators.intervals import build_id_range_filter
from starwright.operators.sieve import split_by_candidate_ids
from starwright.plans.dimensions import dim_date
from starwright.plans.facts import fact_inventory, fact_sales
from starwright.plans.shipments import apply_deliveries, fact_shipments, shipped_orders
from starwright.plans.star import Star
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.extracts import deduplicate_extract
from starwright.sources.scratch import staged

# Maps each per-day row count column to the fact table and role-playing date key that it counts.
DAY_COUNTS = {
    "sales_rows": (FACT_SALES.name, "date_key"),
    "inventory_rows": (FACT_INVENTORY.name, "date_key"),
    "shipped_rows": (FACT_SHIPMENTS.name, "ship_date_key"),
    "due_rows": (FACT_SHIPMENTS.name, "estimated_date_key"),
    "delivered_rows": (FACT_SHIPMENTS.name, "delivery_date_key"),
}

# Metadata key for the first appended date whose facts have not been backfilled yet.
_PENDING_BACKFILL_DAYS = "unfilled-days"


def append_days(star: Star) -> None:
    """Extend the stored calendar to the end date configured in the settings. It is never shortened."""
    current = star.calendar
    metadata = star.warehouse.notes
    extended = Calendar(current.first_day, star.settings.calendar.last_day)
    if extended.last_day > current.last_day:
        metadata.write(
            _PENDING_BACKFILL_DAYS,
            metadata.read(_PENDING_BACKFILL_DAYS)
            or {"from": (current.last_day + timedelta(1)).isoformat()},
        )
        star.warehouse.append(
            DIM_DATE,
            dim_date(star.spark, extended).where(col("date_key") > current.day_count),
        )
        star.calendar = extended


def backfill_new_days(star: Star) -> None:
    """Backfill the facts for the appended dates. Rerunning resumes an interrupted backfill.

    If any fact table is marked ``screened``, the rows are instead validated and loaded by the next refresh.
    """
    if not (pending := star.warehouse.notes.read(_PENDING_BACKFILL_DAYS)):
        return
    days = Calendar(date.fromisoformat(pending["from"]), star.calendar.last_day)
    if not any(star.warehouse.state(fact.name).screened for fact in FACTS):
        run_in_parallel(
            star.spark,
            [
                partial(backfill, star, days)
                for backfill in (_backfill_sales, _backfill_inventory, _fill_shipments)
            ],
        )
    star.warehouse.notes.write(_PENDING_BACKFILL_DAYS, {})


def extend_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extend the calendar to four years after the last run time, and backfill the facts for the new dates.

    Existing shipments delivered on a new date get their ``delivery_date_key``; all other existing facts are
    unchanged. Missing tables are loaded first. Returns each date with counts of the fact rows that reference it.
    """
    star = Star(spark, source_dir, settings)
    star.load_missing(STAR_TABLES.values())
    star = star.reopened(as_of=settings.run_times[-1], calendar_as_of=None)
    append_days(star)
    backfill_new_days(star)

    date_key_dfs = (
        star[fact].selectExpr(f"{key} AS date_key", f"1 AS {name}")
        for name, (fact, key) in DAY_COUNTS.items()
    )
    counts_df = (
        union_all(date_key_dfs)
        .groupBy("date_key")
        .agg(*(count(name).alias(name) for name in DAY_COUNTS))
    )
    dates_df = (
        star[DIM_DATE.name]
        .join(counts_df, "date_key", "left")
        .fillna(0, list(DAY_COUNTS))
    )
    attributes = ("date_key", "week_no", "weekday_no", "quarter_label", "is_holiday")
    return dates_df.select(col("date").alias("calendar_date"), *attributes, *DAY_COUNTS)


def _backfill_sales(star: Star, days: Calendar) -> None:
    with staged(star.headers().where(days.covers("sold_at"))) as headers_df:
        candidate_lines_df = star.sources.raw("sale_details").where(
            build_id_range_filter(headers_df, "sale_id")
        )
        lines_df = deduplicate_extract(
            "sale_details",
            split_by_candidate_ids(candidate_lines_df, headers_df.select("sale_id"))[0],
        )
        _add(star, FACT_SALES, fact_sales(lines_df, headers_df, star.calendar, star))


def _backfill_inventory(star: Star, days: Calendar) -> None:
    readings_df = star.sources.where("stock_readings", days.covers("updated_at"))
    _add(star, FACT_INVENTORY, fact_inventory(readings_df, star.calendar, star))


def _fill_shipments(star: Star, days: Calendar) -> None:
    """Backfill shipments, joining only the orders that ship, may be due or are delivered on a new date."""
    calendar = star.calendar
    join_key = "shipment_order_id"
    previous_max_key = calendar.day_count - days.day_count
    (max_route_hours,) = (
        star.sources["routes"].agg(greatest(F.max("estimated_hours"), lit(0))).first()
    )
    may_be_due = add_hours("shipped_at", lit(max_route_hours)) >= timestamp_ntz_literal(
        days.first_day
    )
    with staged(
        shipped_orders(star.sources, calendar).where(
            may_be_due | days.covers("delivered_at")
        )
    ) as orders_df:
        shipments_df = fact_shipments(
            orders_df, star.sources_near(orders_df), calendar, star
        )
        _add(
            star,
            FACT_SHIPMENTS,
            shipments_df.where(
                greatest("ship_date_key", "estimated_date_key") > previous_max_key
            ),
        )

        delivered_df = apply_deliveries(orders_df, calendar).where(
            col("delivery_date_key") > previous_max_key
        )
        delivery_keys_df = delivered_df.select(
            join_key, col("delivery_date_key").alias("arrival")
        )

        def fill_delivery_date_key(existing_df: DataFrame) -> DataFrame:
            delivery_date_key = expr(
                "coalesce(delivery_date_key, if(actual_hours IS NOT NULL, arrival, NULL))"
            )
            return existing_df.join(delivery_keys_df, join_key, "left").withColumn(
                "delivery_date_key", delivery_date_key
            )

        if not delivery_keys_df.isEmpty():
            star.warehouse.update(
                FACT_SHIPMENTS,
                ["delivery_date_key"],
                fill_delivery_date_key,
                only=[delivery_keys_df.select(join_key)],
            )


def _add(star: Star, fact: TableSpec, df: DataFrame) -> None:
    star.warehouse.append_new(
        fact, conform_to_schema(star.like_stored(fact, df), fact, star.settings.as_of)
    )
