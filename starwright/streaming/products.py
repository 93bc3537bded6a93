"""Streaming job for product changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.model.extracts import PRODUCT_CHANGES, PRODUCTS
from starwright.model.schema import NUM_BUCKETS
from starwright.plans.cleansing import clean_products
from starwright.plans.dimensions import latest_products
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.streaming.runner import arriving, keep_latest, run_stream

LIVE_PRODUCTS = PRODUCTS.variant(
    "live_products",
    *PRODUCT_CHANGES.pick("change_id", "changed_at"),
    description="Cleansed states of the products, each with its change, if any. A product's latest counts.",
    buckets=NUM_BUCKETS,
)


def stream_dim_product(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a cleansed product dimension. Changes are timestamped, so an older one never overrides a newer one."""
    star = Star(spark, source_dir, settings)
    if not star.warehouse.has(LIVE_PRODUCTS.name):
        star.store(LIVE_PRODUCTS, clean_products(star.sources["products"]))
    changes = clean_products(arriving(star, "product_changes"))
    run_stream(
        star,
        LIVE_PRODUCTS.name,
        changes,
        partial(keep_latest, LIVE_PRODUCTS, latest_products),
    )
    current_products = latest_products(star.warehouse.read(LIVE_PRODUCTS))
    return current_products.select(
        "product_id", "change_id", "product_name", "category", "price"
    )
