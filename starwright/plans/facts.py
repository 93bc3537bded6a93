"""Builders for the sales and inventory fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import Calendar, month_start
from starwright.functions.measures import line_total, sales_aggregates
from starwright.model.schema import FACT_INVENTORY, FACT_SALES
from starwright.operators.frames import TableProvider
from starwright.operators.integrity import (
    filter_valid_foreign_keys,
    filter_valid_foreign_key_pruned,
)


def lookup_date_key(
    df: DataFrame,
    timestamp: Column | str,
    calendar: Calendar,
    key_column: str = "date_key",
) -> DataFrame:
    """Add the date key and ``month_start`` for a timestamp. Rows outside the calendar are dropped."""
    date_columns = {
        key_column: calendar.date_key(timestamp),
        "month_start": month_start(timestamp),
    }
    return df.where(calendar.covers(timestamp)).withColumns(date_columns)


def build_dated_sales(
    lines: DataFrame, headers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the header, date key and total to already deduplicated sale lines. Foreign keys are not validated."""
    sales = lookup_date_key(headers.drop("sale_total"), "sold_at", calendar)
    return lines.join(sales, "sale_id").withColumn("total", line_total())


def join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join sale lines to headers and deduplicate. Duplicates share the join key, so no extra shuffle is needed."""
    # One sort uses less memory than the two hash tables of ``dropDuplicates``, and a downstream join can reuse it.
    row_number = F.row_number().over(
        Window.partitionBy("sale_id", "sale_line_id").orderBy("sale_line_id")
    )
    return (
        lines.join(headers, "sale_id")
        .withColumn("_copy_no", row_number)
        .where("_copy_no = 1")
        .drop("_copy_no")
    )


def build_deduplicated_sales(
    lines: DataFrame, headers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Like ``build_dated_sales``, for lines that may contain duplicates."""
    sales = headers.drop("sale_total").where(calendar.covers("sold_at"))
    return lookup_date_key(
        join_lines_to_headers(lines, sales), "sold_at", calendar
    ).withColumn("total", line_total())


def fact_sales(
    lines: DataFrame,
    headers: DataFrame,
    calendar: Calendar,
    dimensions: TableProvider,
    attributes: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the ``build_dated_sales`` rows with valid product, customer and employee keys.

    Customer and employee keys are validated on the headers, which are far fewer than the lines. Each DataFrame
    in ``attributes`` has one row per member of a dimension, with the key as its first column; joining it
    replaces that foreign key check.
    """
    attributes_by_key = {
        attribute_df.columns[0]: attribute_df for attribute_df in attributes
    }

    def join_dimensions(df: DataFrame, *columns: str) -> DataFrame:
        for key in FACT_SALES.foreign_keys(*columns):
            if key.column in attributes_by_key:
                df = df.join(attributes_by_key[key.column], key.column)
            else:
                df = filter_valid_foreign_keys(df, dimensions, [key])
        return df

    return build_dated_sales(
        join_dimensions(lines, "product_id"),
        join_dimensions(headers, "customer_id", "employee_id"),
        calendar,
    )


def build_full_fact_sales(
    lines: DataFrame, headers: DataFrame, calendar: Calendar, dimensions: TableProvider
) -> DataFrame:
    """Build ``fact_sales`` from full extracts that may contain duplicates. Uses extra scans to shuffle only once."""
    product_fk, customer_fk, employee_fk = FACT_SALES.foreign_keys(
        "product_id", "customer_id", "employee_id"
    )
    headers = filter_valid_foreign_keys(
        filter_valid_foreign_key_pruned(headers, dimensions, customer_fk),
        dimensions,
        [employee_fk],
    )
    return build_deduplicated_sales(
        filter_valid_foreign_key_pruned(lines, dimensions, product_fk),
        headers,
        calendar,
    )


def product_sales(
    lines: DataFrame,
    headers: DataFrame,
    calendar: Calendar,
    dimensions: TableProvider,
    periods: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``fact_sales`` by product and period. Validating product keys after aggregation saves a shuffle."""
    headers = filter_valid_foreign_keys(
        headers, dimensions, FACT_SALES.foreign_keys("customer_id", "employee_id")
    )
    totals = (
        build_dated_sales(lines, headers, calendar)
        .groupBy("product_id", *periods)
        .agg(*sales_aggregates())
    )
    return filter_valid_foreign_keys(
        totals, dimensions, FACT_SALES.foreign_keys("product_id")
    )


def list_sale_lines(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the sales fact columns for display, with the sale date instead of the date key."""
    fk_columns = ("product_id", "customer_id", "employee_id")
    return sales.selectExpr(
        "sale_line_id",
        "sale_id",
        "date(sold_at) AS sale_date",
        *fk_columns,
        "quantity",
        "unit_price",
        "total",
        *extra_columns,
    )


def build_dated_readings(readings: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the date key to already deduplicated stock readings. The product key is not validated."""
    return lookup_date_key(readings, "updated_at", calendar)


def fact_inventory(
    readings: DataFrame, calendar: Calendar, dimensions: TableProvider
) -> DataFrame:
    """Return the ``build_dated_readings`` rows with a valid product key. Multiple readings per day are all kept."""
    foreign_keys = FACT_INVENTORY.foreign_keys("product_id")
    return filter_valid_foreign_keys(
        build_dated_readings(readings, calendar), dimensions, foreign_keys
    )


def build_full_fact_inventory(
    readings: DataFrame, calendar: Calendar, dimensions: TableProvider
) -> DataFrame:
    """Build ``fact_inventory`` from stored readings that may have duplicates. Uses extra scans to shuffle only once."""
    (product_fk,) = FACT_INVENTORY.foreign_keys("product_id")
    valid_df = filter_valid_foreign_key_pruned(
        readings.where(calendar.covers("updated_at")), dimensions, product_fk
    )
    return build_dated_readings(
        valid_df.dropDuplicates(list(FACT_INVENTORY.key)), calendar
    )
