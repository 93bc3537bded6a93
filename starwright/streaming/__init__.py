"""Structured Streaming jobs that load incoming files."""

from starwright.streaming.inventory import stream_current_stock, stream_fact_inventory
from starwright.streaming.landing import land_extracts
from starwright.streaming.products import stream_dim_product
from starwright.streaming.sales import (
    stream_daily_revenue,
    stream_fact_sales,
    stream_quality_checks,
    stream_sales_to_shipments,
)

__all__ = [
    "land_extracts",
    "stream_current_stock",
    "stream_daily_revenue",
    "stream_dim_product",
    "stream_fact_inventory",
    "stream_fact_sales",
    "stream_quality_checks",
    "stream_sales_to_shipments",
]
