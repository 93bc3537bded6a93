"""Builders for the eight dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_format,
    dayofmonth,
    dayofweek,
    elt,
    expr,
    format_string,
    lit,
    quarter,
    year,
)

from starwright.functions.dates import Calendar, is_holiday, week_number
from starwright.functions.text import assign_region, add_prefix, text_key
from starwright.model import rules
from starwright.operators.frames import literal_table
from starwright.operators.grouping import first_per_key, last_per_key
from starwright.operators.integrity import add_missing_members
from starwright.operators.ordered import assign_surrogate_keys
from starwright.sources.scratch import materialize

LOCATION_KEY = ("city_key", "postal_key")


def dim_date(
    spark: SparkSession,
    calendar: Calendar,
    holidays: Sequence[tuple[int, int]] = rules.HOLIDAYS,
    month_names: Sequence[str] = (),
    weekday_names: Sequence[str] = (),
) -> DataFrame:
    """Build the date dimension, one row per day. Names default to English; custom lists start at January and Sunday."""
    days = spark.range(1, calendar.day_count + 1, numPartitions=1).selectExpr(
        "int(id) AS date_key"
    )
    month = F.month("date")
    weekday = dayofweek("date")
    return days.withColumn("date", calendar.day()).withColumns(
        {
            "year_no": year("date"),
            "quarter_no": quarter("date"),
            "month_no": month,
            "month_name": (
                elt(month, *map(lit, month_names))
                if month_names
                else date_format("date", "MMMM")
            ),
            "week_no": week_number("date"),
            "day_no": dayofmonth("date"),
            "weekday_no": weekday,
            "weekday_name": (
                elt(weekday, *map(lit, weekday_names))
                if weekday_names
                else date_format("date", "EEEE")
            ),
            "is_holiday": is_holiday("date", holidays),
            "quarter_label": format_string(
                rules.QUARTER_LABEL, quarter("date"), year("date")
            ),
        }
    )


def dim_shipment_status(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the five shipment statuses and their codes."""
    return literal_table(
        spark,
        rules.SHIPMENT_STATUSES,
        "status_id int, status_name string, description string",
    )


def build_entity_dimension(source_df: DataFrame, entity: str) -> DataFrame:
    """Build a product, customer, employee, supplier or carrier dimension by adding the business key."""
    return source_df.withColumn(
        f"{entity}_key", add_prefix(rules.KEY_PREFIXES[entity], f"{entity}_id")
    )


def get_category_keys(products: DataFrame) -> DataFrame:
    """Return each product's normalized category key, which reports group by."""
    return products.select("product_id", text_key("category").alias("category_key"))


def latest_products(changes: DataFrame) -> DataFrame:
    """Return the latest change record for each product, regardless of arrival time and duplicates."""
    return last_per_key(
        changes.drop("received_at"), ["product_id"], ["changed_at", "change_id"]
    )


def dim_location(shipment_details: DataFrame, routes: DataFrame) -> DataFrame:
    """Build locations from shipment addresses (batch 1), then route origins (2) and destinations (3) in new cities."""
    addresses = distinct_locations(shipment_details, batch_no=1)
    return assign_location_keys(
        add_missing_members(addresses, route_locations(routes), ["city_key"])
    )


def count_locations_per_city(locations: DataFrame) -> DataFrame:
    """Return each city's location count (``places``) and sum of location ids (``place_ids``)."""
    by_city = locations.groupBy(text_key("city").alias("city_key"))
    return by_city.agg(
        count("*").alias("places"), F.sum("location_id").alias("place_ids")
    )


def count_source_locations_per_city(
    shipment_details: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the expected ``count_locations_per_city`` counts from the sources, without assigning surrogate keys."""
    addresses = shipment_details.selectExpr("city", "postal_code", "true AS addressed")
    endpoints = routes.selectExpr(
        "explode(array(origin, destination))", "NULL", "false"
    )
    locations = with_location_key(
        addresses.union(endpoints).where("city IS NOT NULL")
    ).select(*LOCATION_KEY, "addressed")
    by_city = locations.distinct().groupBy("city_key")
    return by_city.agg(
        expr("greatest(count_if(addressed), 1) AS places"),
        expr("bigint(NULL) AS place_ids"),
    )


def route_locations(routes: DataFrame) -> DataFrame:
    """Return the distinct route endpoint cities with null postal codes, preferring the origin spelling."""
    endpoints = routes.selectExpr(
        "stack(2, 2, origin, 3, destination) AS (batch_no, city)",
        "string(NULL) AS postal_code",
    )
    return first_per_key(
        with_location_key(endpoints.where("city IS NOT NULL")),
        ["city_key"],
        ["batch_no", "city"],
    )


def with_location_key(addresses: DataFrame) -> DataFrame:
    """Add the ``LOCATION_KEY`` columns: the normalized city and postal code."""
    return addresses.withColumns(
        {"city_key": text_key("city"), "postal_key": text_key("postal_code")}
    )


def distinct_locations(addresses: DataFrame, batch_no: int) -> DataFrame:
    """Deduplicate addresses by location key, keeping the spellings that sort first. Null cities are skipped."""
    # Materialize the distinct values so that the large table is scanned only once.
    distinct_addresses = materialize(
        addresses.select("city", "postal_code").where("city IS NOT NULL").distinct()
    )
    return (
        with_location_key(distinct_addresses)
        .groupBy(*LOCATION_KEY)
        .agg(F.min("city").alias("city"), F.min("postal_code").alias("postal_code"))
        .withColumn("batch_no", lit(batch_no))
    )


def assign_location_keys(locations: DataFrame, start: int = 1) -> DataFrame:
    """Assign a surrogate key and a region to each location."""
    keyed_df = assign_surrogate_keys(
        locations, ["batch_no", *LOCATION_KEY], "location_id", start
    )
    return keyed_df.withColumn("region", assign_region("city"))
