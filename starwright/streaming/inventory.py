"""Streaming jobs for stock readings. Each keeps the latest readings per key, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lead, row_number, to_date

from starwright.model.schema import NUM_BUCKETS, FACT_INVENTORY, MONTH_START
from starwright.model.specs import DATE, Field, TableSpec
from starwright.operators.grouping import last_per_key
from starwright.plans.cleansing import clean_stock
from starwright.plans.facts import fact_inventory
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.extracts import deduplicate_extract
from starwright.streaming.runner import arriving, keep_latest, run_stream

DAILY_INVENTORY = TableSpec(
    "daily_inventory",
    "The repaired stock of each product and day, from the reading entered last.",
    (
        *FACT_INVENTORY.pick("product_id"),
        Field("reading_date", DATE, "Day of the reading", required=True),
        *FACT_INVENTORY.pick("inventory_id", "quantity"),
        MONTH_START,
    ),
    key=("month_start", "product_id", "reading_date"),
    partition_by=("month_start",),
)

RECENT_READINGS = TableSpec(
    "recent_stock_readings",
    "Recent readings, among them the last two of each product.",
    FACT_INVENTORY.pick("product_id", "inventory_id", "updated_at", "quantity"),
    key=("product_id", "inventory_id"),
    buckets=NUM_BUCKETS,
)


def stream_fact_inventory(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a cleansed inventory fact with one row per product and day. Late readings update their own day."""

    def merge_latest_per_day(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return last_per_key(
            existing_df.unionByName(batch_df), DAILY_INVENTORY.key, ["inventory_id"]
        )

    def upsert_daily_inventory(star: Star, readings: DataFrame, batch_no: int) -> None:
        facts = clean_stock(
            fact_inventory(
                deduplicate_extract("stock_readings", readings), star.calendar, star
            )
        )
        batch_df = facts.withColumn("reading_date", to_date("updated_at")).select(
            *DAILY_INVENTORY.columns
        )
        star.warehouse.merge(DAILY_INVENTORY, batch_df, merge_latest_per_day)

    star = Star(spark, source_dir, settings)
    run_stream(
        star,
        DAILY_INVENTORY.name,
        arriving(star, "stock_readings"),
        upsert_daily_inventory,
    )
    return star.warehouse.read(DAILY_INVENTORY).drop("month_start")


def stream_current_stock(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track each product's current stock level and flag products that went out of stock in their latest reading."""
    newest_first = Window.partitionBy("product_id").orderBy(
        desc("updated_at"), desc("inventory_id")
    )
    recency_rank = row_number().over(newest_first)

    def get_latest_two_readings(readings: DataFrame) -> DataFrame:
        # Spark pushes the rank limit below the window's shuffle, so each task emits at most two rows per product.
        return readings.distinct().withColumn("age", recency_rank).where("age <= 2")

    star = Star(spark, source_dir, settings)
    valid_readings = (
        arriving(star, "stock_readings").select(*RECENT_READINGS.columns).dropna()
    )
    run_stream(
        star,
        RECENT_READINGS.name,
        valid_readings,
        partial(keep_latest, RECENT_READINGS, get_latest_two_readings),
    )
    return (
        get_latest_two_readings(star.warehouse.read(RECENT_READINGS))
        .withColumn("previous_quantity", lead("quantity").over(newest_first))
        .where("age = 1")
        .drop("age")
        .withColumn(
            "ran_out", expr("(quantity <= 0 AND previous_quantity > 0) IS TRUE")
        )
    )
