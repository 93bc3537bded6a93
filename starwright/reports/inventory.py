"""Inventory reports: stock levels over time and stock compared with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    try_divide,
)

from starwright.functions.measures import coalesce_zero, row_count
from starwright.operators.asof import as_of_join
from starwright.operators.frames import union_all
from starwright.operators.grouping import last_per_key
from starwright.operators.ordered import running_sum, with_window_functions
from starwright.plans.cleansing import clean_stock
from starwright.plans.facts import build_dated_readings
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings


def inventory_daily(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last inventory reading entered (highest ``inventory_id``) for each product and day."""
    star = Star(spark, source_dir, settings)
    reading_date = star.calendar.day().alias("reading_date")
    readings = star["fact_inventory"].select(
        "product_id", reading_date, "inventory_id", "quantity"
    )
    return last_per_key(
        readings,
        ["product_id", "reading_date"],
        ["inventory_id"],
        row_count("readings"),
    )


def month_end_stock(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's cleansed stock level and value at every month end since its first reading.

    Months without readings are forward-filled. Readings after the report day are ignored.
    """
    star = Star(spark, source_dir, settings)
    end_date = settings.report_day
    # Duplicates don't affect which reading is latest, and the price join drops unknown products.
    readings = (
        clean_stock(
            build_dated_readings(star.superset("fact_inventory"), star.calendar)
        )
        .where("quantity IS NOT NULL")
        .select(
            "product_id",
            "month_start",
            star.calendar.day().alias("reading_date"),
            "inventory_id",
            "quantity",
        )
        .where(col("reading_date") <= end_date)
    )
    closing_stock = last_per_key(
        readings, ["product_id", "month_start"], ["reading_date", "inventory_id"]
    )
    # Each product now has at most one row per month, so the window partitions stay small.
    next_reading_month = lead("month_start").over(
        Window.partitionBy("product_id").orderBy("month_start")
    )
    return (
        closing_stock.withColumn(
            "last_month",
            coalesce(add_months(next_reading_month, -1), lit(end_date.replace(day=1))),
        )
        .join(star["dim_product"].select("product_id", "price"), "product_id")
        .withColumn(
            "month",
            expr("explode(sequence(month_start, last_month, INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            "product_id",
            "last_day(month) AS month_end",
            "reading_date",
            "quantity",
            "CAST(quantity * price AS decimal(38,2)) AS stock_value",
        )
    )


def stockout_spells(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each run of consecutive out-of-stock readings per product, with the time it was back in stock."""
    star = Star(spark, source_dir, settings)
    readings = star["fact_inventory"].where("quantity IS NOT NULL")
    with_running_count = with_window_functions(
        readings.selectExpr(
            "product_id", "updated_at", "inventory_id", "int(quantity > 0) AS in_stock"
        ),
        keys=["product_id"],
        order=["updated_at", "inventory_id"],
        functions={"in_stock_so_far": running_sum("in_stock")},
        sized_by=star.superset("fact_inventory"),
    )
    # Gaps and islands: a stockout's readings and the one that ends it share the same count of prior in-stock readings.
    islands = with_running_count.groupBy(
        "product_id", expr("in_stock_so_far - in_stock")
    ).agg(
        expr("min(struct(updated_at, inventory_id)) AS first"),
        expr("max(updated_at) FILTER (WHERE in_stock = 1) AS ended_at"),
        expr("count_if(in_stock = 0) AS readings"),
    )
    return islands.where("readings > 0").selectExpr(
        "product_id",
        "first.inventory_id AS first_inventory_id",
        "first.updated_at AS started_at",
        "ended_at",
        "readings",
    )


def stock_at_sale(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """As-of join each sale line to its product's last known stock level and flag oversold lines."""
    star = Star(spark, source_dir, settings)
    sources = star.sources
    readings = clean_stock(
        sources.where(
            "stock_readings", "quantity IS NOT NULL AND updated_at IS NOT NULL"
        )
    )
    sales_with_stock = as_of_join(
        star["fact_sales"].select("sale_line_id", "product_id", "sold_at", "quantity"),
        readings.selectExpr(
            "product_id", "updated_at", "inventory_id", "quantity AS on_hand"
        ),
        key="product_id",
        event_order=("sold_at", "sale_line_id"),
        state_order=("updated_at", "inventory_id"),
        sized_by=union_all(
            [star.superset("fact_sales"), sources.raw("stock_readings")]
        ),
    )
    return sales_with_stock.selectExpr(
        "sale_line_id",
        "product_id",
        "quantity",
        "inventory_id",
        "on_hand",
        "quantity > on_hand AS oversold",
    )


def stock_turnover(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's monthly turnover as units sold divided by mean cleansed stock.

    Both facts are aggregated before the join to avoid fan-out.
    """
    star = Star(spark, source_dir, settings)
    keys = ["product_id", "month_start"]
    sales = star.product_sales(col("month_start"))
    stock = (
        clean_stock(star["fact_inventory"])
        .groupBy(*keys)
        .agg(count("quantity").alias("readings"), avg("quantity").alias("mean_stock"))
    )
    return (
        sales.join(stock, keys, "full")
        .select(
            *keys,
            *(
                coalesce_zero(measure).alias(measure)
                for measure in ("units", "revenue", "readings")
            ),
            "mean_stock",
        )
        .withColumn("turnover", try_divide("units", "mean_stock"))
    )
