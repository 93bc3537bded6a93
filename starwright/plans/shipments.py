"""Shipment fact table and its order-level aggregate.

The fact has one row per combination of order, sale line, address, carrier route, and location in the
origin and destination cities. This fan-out makes it several times larger than its sources, so the
shuffle joins run first and the fan-out joins last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, hour

from starwright.functions.dates import Calendar, hours_between
from starwright.functions.measures import row_count
from starwright.functions.shipping import (
    delivery_time,
    encode_status,
    shipping_cost,
    shipping_rate,
)
from starwright.functions.text import text_key
from starwright.model.schema import FACT_SHIPMENTS
from starwright.operators.checksums import HASH_HALVES, row_hash
from starwright.operators.frames import TableProvider
from starwright.operators.grouping import first_per_key, skew_safe_join
from starwright.operators.integrity import (
    filter_valid_foreign_keys,
    filter_valid_foreign_key_pruned,
)
from starwright.plans.facts import join_lines_to_headers, lookup_date_key

ORDER_COLUMNS = (
    "shipment_order_id",
    "shipment_detail_id",
    "route_id",
    "origin_id",
    "destination_id",
    "ship_date_key",
    "estimated_date_key",
    "delivery_date_key",
    "customer_id",
    "carrier_id",
    "status_id",
    "estimated_hours",
    "actual_hours",
    "cost",
)

# Columns that are constant across all fact rows for a given order and route.
ROUTE_COLUMNS = (
    *(
        column
        for column in ORDER_COLUMNS
        if column not in ("shipment_detail_id", "origin_id", "destination_id")
    ),
    "ship_method",
)

_LINE_COLUMNS = ("sale_id", "sale_line_id", "product_id")


def fact_shipments(
    orders: DataFrame,
    sources: TableProvider,
    calendar: Calendar,
    dimensions: TableProvider,
) -> DataFrame:
    """Build the shipment fact rows for orders returned by ``shipped_orders``."""
    locations = _location_lookup(dimensions)
    order_destinations = _enrich_orders_with_valid_carrier(
        orders.join(_shipment_destinations(sources), "shipment_order_id"),
        calendar,
        dimensions,
    )
    shipment_lines = order_destinations.join(
        _valid_lines_with_customer(sources, dimensions), "sale_id"
    )
    route_origins = get_route_origins(sources).join(
        locations.toDF("origin_key", "origin_id"), "origin_key"
    )
    routed_lines = estimate_delivery(
        shipment_lines.join(route_origins, "carrier_id"), calendar
    )
    return routed_lines.join(
        locations.toDF("destination_key", "destination_id"), "destination_key"
    )


def count_fact_rows(
    orders: DataFrame,
    sources: TableProvider,
    calendar: Calendar,
    dimensions: TableProvider,
    city_stats: DataFrame,
) -> DataFrame:
    """Return ``ROUTE_COLUMNS`` and the expected ``fact_rows`` count for each shipped order and route.

    The fact rows are never materialized. ``destination_ids`` is the sum of ``destination_id`` over those rows.
    """
    line_counts = (
        _valid_lines_with_customer(sources, dimensions)
        .groupBy("sale_id", "customer_id")
        .agg(row_count("lines"))
    )
    destination_totals = (
        skew_safe_join(
            _shipment_destinations(sources),
            city_stats.withColumnRenamed("city_key", "destination_key"),
            "destination_key",
        )
        .groupBy("shipment_order_id")
        .agg(F.sum("places").alias("places"), F.sum("place_ids").alias("place_ids"))
    )
    routes = get_route_origins(sources).join(
        city_stats.selectExpr("city_key AS origin_key", "places AS origins"),
        "origin_key",
    )
    orders = skew_safe_join(
        _enrich_orders_with_valid_carrier(orders, calendar, dimensions),
        line_counts,
        "sale_id",
    ).join(destination_totals, "shipment_order_id")
    return estimate_delivery(orders.join(routes, "carrier_id"), calendar).selectExpr(
        *ROUTE_COLUMNS,
        "lines * origins * places AS fact_rows",
        "lines * origins * place_ids AS destination_ids",
    )


def find_stale_orders(fact: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Return the IDs of orders whose rows in the uncleansed fact don't match the ``count_fact_rows`` output.

    This detects late-arriving lines, addresses and dimension members, new locations in a city, and status
    changes, none of which are timestamped in the sources. Each side shuffles one checksum per order.
    """
    key = "shipment_order_id"
    type_casts = {
        column: col(column).cast(fact.schema[column].dataType)
        for column in ROUTE_COLUMNS
    }
    checksum_terms = (
        "fact_rows",
        "destination_ids",
        *(f"fact_rows * {half}" for half in HASH_HALVES),
    )

    def compute_checksums(df: DataFrame, output_column: str) -> DataFrame:
        hashed = df.withColumns(type_casts).withColumn("hash", row_hash(ROUTE_COLUMNS))
        return hashed.groupBy(key).agg(
            array(*(F.sum(expr(term)) for term in checksum_terms)).alias(output_column)
        )

    stored = fact.selectExpr(
        *ROUTE_COLUMNS, "1L AS fact_rows", "destination_id AS destination_ids"
    )
    compared = compute_checksums(stored, "stored").join(
        compute_checksums(expected_counts, "counted"), key, "left"
    )
    return compared.where("stored IS DISTINCT FROM counted").select(key)


def collapse_shipments(fact: DataFrame) -> DataFrame:
    """Aggregate the fact to one row per order, with its lowest address, route and location IDs and a ``fact_rows`` count."""
    sort_columns = ["shipment_detail_id", "route_id", "origin_id", "destination_id"]
    # Picking the first row by several columns requires a sort, so collapse the sale lines with a hash aggregate first.
    line_counts = fact.groupBy(*ORDER_COLUMNS).agg(row_count("lines"))
    return first_per_key(
        line_counts,
        ["shipment_order_id"],
        sort_columns,
        F.sum("lines").alias("fact_rows"),
    ).drop("lines")


def build_order_level_shipments(
    sources: TableProvider, calendar: Calendar, dimensions: TableProvider
) -> DataFrame:
    """Compute the ``collapse_shipments`` result directly from the sources, without materializing the fan-out."""
    city_stats = (
        _location_lookup(dimensions)
        .groupBy("city_key")
        .agg(F.min("location_id"), row_count())
    )
    line_counts = (
        _valid_sale_lines(sources, dimensions)
        .groupBy("sale_id")
        .agg(row_count("lines"))
    )
    destinations = city_stats.toDF("destination_key", "destination_id", "places")
    order_destinations = skew_safe_join(
        _shipment_destinations(sources), destinations, "destination_key"
    )
    first_destinations = first_per_key(
        order_destinations.drop("destination_key"),
        ["shipment_order_id"],
        ["shipment_detail_id"],
        F.sum("places").alias("destinations"),
    )
    routes = get_route_origins(sources).join(
        city_stats.toDF("origin_key", "origin_id", "origins"), "origin_key"
    )
    orders = _filter_loadable_orders(
        shipped_orders(sources, calendar), sources, calendar, dimensions
    )
    orders = skew_safe_join(orders, line_counts, "sale_id").join(
        first_destinations, "shipment_order_id"
    )
    routed_orders = estimate_delivery(orders.join(routes, "carrier_id"), calendar)
    return first_per_key(
        routed_orders.selectExpr(
            *ORDER_COLUMNS, "lines * destinations * origins AS repeats"
        ),
        ["shipment_order_id"],
        ["route_id"],
        F.sum("repeats").alias("fact_rows"),
    ).drop("repeats")


def shipped_orders(sources: TableProvider, calendar: Calendar) -> DataFrame:
    """Return the orders shipped within the calendar range, with ``ship_date_key`` and ``month_start`` added."""
    return lookup_date_key(
        sources["shipment_orders"], "shipped_at", calendar, "ship_date_key"
    )


def get_first_destinations(sources: TableProvider) -> DataFrame:
    """Return each order's first address, with its normalized city as ``destination_key``."""
    return first_per_key(
        _shipment_destinations(sources), ["shipment_order_id"], ["shipment_detail_id"]
    )


def get_route_origins(sources: TableProvider) -> DataFrame:
    """Return each route's carrier and estimated hours, with its normalized origin as ``origin_key``."""
    return sources["routes"].select(
        "carrier_id",
        "route_id",
        "estimated_hours",
        text_key("origin").alias("origin_key"),
    )


def apply_deliveries(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the delivery date key and duration to delivered orders. Dates outside the calendar get a null key."""
    return orders.withColumn("delivered_at", delivery_time()).withColumns(
        {
            "delivery_date_key": calendar.date_key("delivered_at"),
            "actual_hours": hours_between("shipped_at", "delivered_at"),
        }
    )


def estimate_delivery(routed_orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the shipping cost and estimated delivery date key. Rows due outside the calendar range are dropped."""
    # Route durations are whole hours, so the key can be derived from the ship hour without date arithmetic.
    estimated_date_key = expr(
        "int(ship_date_key + floor((ship_hour + bigint(estimated_hours)) / 24))"
    )
    estimates = {"estimated_date_key": estimated_date_key, "cost": shipping_cost()}
    return routed_orders.where(
        estimated_date_key.between(1, calendar.day_count)
    ).withColumns(estimates)


def _filter_loadable_orders(
    orders: DataFrame,
    sources: TableProvider,
    calendar: Calendar,
    dimensions: TableProvider,
) -> DataFrame:
    """Return the enriched orders that have both a valid carrier and a valid customer."""
    sale_customers = sources["sale_headers"].select("sale_id", "customer_id")
    valid_sales = filter_valid_foreign_keys(
        sale_customers, dimensions, FACT_SHIPMENTS.foreign_keys("customer_id")
    )
    return _enrich_orders_with_valid_carrier(orders, calendar, dimensions).join(
        valid_sales, "sale_id"
    )


def _enrich_orders_with_valid_carrier(
    orders: DataFrame, calendar: Calendar, dimensions: TableProvider
) -> DataFrame:
    """Keep the orders with a valid carrier and add the order-level columns ahead of the fan-out joins."""
    derived_columns = {
        "status_id": encode_status("ship_status"),
        "ship_hour": hour("shipped_at"),
        **shipping_rate(),
    }
    orders = apply_deliveries(orders, calendar).withColumns(derived_columns)
    return filter_valid_foreign_keys(
        orders, dimensions, FACT_SHIPMENTS.foreign_keys("carrier_id")
    )


def _valid_lines_with_customer(
    sources: TableProvider, dimensions: TableProvider
) -> DataFrame:
    """Return deduplicated sale lines with a valid product and customer, including ``customer_id``."""
    product_fk, customer_fk = FACT_SHIPMENTS.foreign_keys("product_id", "customer_id")
    return join_lines_to_headers(
        filter_valid_foreign_key_pruned(
            sources["sale_details"].select(*_LINE_COLUMNS), dimensions, product_fk
        ),
        filter_valid_foreign_key_pruned(
            sources["sale_headers"].select("sale_id", "customer_id"),
            dimensions,
            customer_fk,
        ),
    )


def _valid_sale_lines(sources: TableProvider, dimensions: TableProvider) -> DataFrame:
    lines = (
        sources["sale_details"].select(*_LINE_COLUMNS).dropDuplicates(["sale_line_id"])
    )
    return filter_valid_foreign_keys(
        lines, dimensions, FACT_SHIPMENTS.foreign_keys("product_id")
    )


def _shipment_destinations(sources: TableProvider) -> DataFrame:
    destination_key = text_key("city").alias("destination_key")
    return sources["shipment_details"].select(
        "shipment_order_id", "shipment_detail_id", destination_key
    )


def _location_lookup(dimensions: TableProvider) -> DataFrame:
    return dimensions["dim_location"].select(
        text_key("city").alias("city_key"), "location_id"
    )
