"""Sales reports over the calendar, geography, category and employee hierarchies.

Facts are pre-aggregated to the finest grain that a report needs. Subtotals and attributes are added to
those aggregates, never to the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    rank,
    year,
)

from starwright.functions.dates import quarter_start
from starwright.functions.measures import (
    sum_amounts,
    coalesce_zero,
    row_count,
    sales_aggregates,
)
from starwright.functions.text import (
    assign_region,
    standard_category,
    standard_city,
    text_key,
)
from starwright.model.schema import DIM_CUSTOMER
from starwright.operators.frames import conform_to_schema
from starwright.plans.dimensions import get_category_keys
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings

CALENDAR_LEVELS = ("year", "quarter", "month", "week", "day")
CUBE_LINES_PER_TASK = 200_000


def daily_sales(star: Star) -> DataFrame:
    """Return sales totals and calendar attributes for each day that has sales.

    Each sale belongs to a single day, so the distinct ``sale_count`` is additive across days.
    """
    sale_count = count_distinct("sale_id").alias("sale_count")
    totals = star["fact_sales"].groupBy("date_key").agg(*sales_aggregates(), sale_count)
    return totals.join(star["dim_date"], "date_key")


def sales_time_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up sales by year, quarter, month, week and day, with a grand total. Weeks are split at month boundaries."""
    levels = [f"{level}_no" for level in CALENDAR_LEVELS]
    daily_totals = daily_sales(Star(spark, source_dir, settings))
    totals = daily_totals.rollup(*levels).agg(
        _rollup_level("all", *CALENDAR_LEVELS),
        *_sums("line_count", "sale_count", "units"),
    )
    return totals.select(
        "grain", *levels, "line_count", "sale_count", "units", "revenue"
    )


def sales_by_weekday(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by weekday and public holiday flag, counting only days that had sales."""
    daily_totals = daily_sales(Star(spark, source_dir, settings))
    totals = daily_totals.groupBy("weekday_no", "weekday_name", "is_holiday").agg(
        row_count("day_count"), *_sums("line_count", "sale_count")
    )
    return totals.selectExpr("*", "sale_count / day_count AS sales_per_day")


def sales_geography_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up sales and buyer counts by region and cleansed city, with a country total."""
    star = Star(spark, source_dir, settings)
    customer_locations = (
        star["dim_customer"]
        .withColumn("city", standard_city("city"))
        .select(
            "customer_id",
            assign_region("city").alias("region"),
            text_key("city").alias("city_key"),
        )
    )
    customer_sales = (
        star["fact_sales"]
        .groupBy("customer_id")
        .agg(*sales_aggregates())
        .join(customer_locations, "customer_id")
    )
    totals = customer_sales.rollup("region", "city_key").agg(
        _rollup_level("country", "region", "city"),
        row_count("buyers"),
        *_sums("line_count"),
    )
    return totals.select(
        "grain", "region", "city_key", "buyers", "line_count", "revenue"
    )


def customer_postal_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up customer counts, buyer counts and sales by country, cleansed city and postal code."""
    star = Star(spark, source_dir, settings)
    levels = {
        "country": col("country"),
        "city_key": text_key(standard_city("city")),
        "postal_key": text_key("postal_code"),
    }
    customer_locations = conform_to_schema(
        star["dim_customer"], DIM_CUSTOMER, settings.as_of
    ).withColumns(levels)
    customer_sales = star["fact_sales"].groupBy("customer_id").agg(*sales_aggregates())
    totals = (
        customer_locations.join(customer_sales, "customer_id", "left")
        .rollup(*levels)
        .agg(
            _rollup_level("country", "city", "postal_code"),
            row_count("customer_count"),
            count("line_count").alias("buyers"),
            coalesce_zero(F.sum("line_count")).alias("line_count"),
            sum_amounts("revenue").alias("revenue"),
        )
    )
    # Country is the top of this hierarchy, so the grand total row has a null grain and is dropped.
    return totals.select(
        "grain", *levels, "customer_count", "buyers", "line_count", "revenue"
    ).dropna(subset="grain")


def sales_cube(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by every combination of year, cleansed category and the employee's job title.

    ``rolled_up`` is a grouping ID that distinguishes subtotals from null values. Its bits 4, 2 and 1 are set
    when year, category and job title, respectively, are rolled up.
    """
    star = Star(spark, source_dir, settings)
    grouping_bits = {"year_no": 4, "category_key": 2, "title_key": 1}
    categories = get_category_keys(
        star["dim_product"].withColumn("category", standard_category("category"))
    )
    facts = star.sales_with(categories, _job_title_lookup(star)).withColumn(
        "year_no", year("month_start")
    )
    # Partition by customer so that the 8x expansion is partially aggregated before the next shuffle.
    # The built-in cube would lose that partitioning and shuffle every expanded row. The partition count is
    # explicit because Spark would otherwise size the partitions by their pre-expansion rows.
    num_partitions = max(
        star.superset("fact_sales").count() // CUBE_LINES_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    customer_sales = (
        facts.groupBy(*grouping_bits, "customer_id")
        .agg(*sales_aggregates())
        .repartition(num_partitions, "customer_id")
    )
    grouping_sets = customer_sales.withColumn(
        "rolled_up", expr("explode(sequence(0, 7))")
    ).withColumns(
        {
            column: expr(f"if(rolled_up & {bit} = 0, {column}, NULL)")
            for column, bit in grouping_bits.items()
        }
    )
    buyer_count = count_distinct("customer_id").alias("buyers")
    cube = grouping_sets.groupBy("rolled_up", *grouping_bits).agg(
        buyer_count, *_sums("line_count")
    )
    return cube.select("rolled_up", *grouping_bits, "line_count", "buyers", "revenue")


def category_growth(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly revenue per category with prior-month, prior-year and year-to-date revenue and YoY growth."""
    star = Star(spark, source_dir, settings)
    monthly_revenue = (
        star.sales_with(get_category_keys(star["dim_product"]))
        .groupBy("category_key", "month_start")
        .agg(coalesce_zero(sum_amounts("total")).alias("revenue"))
    )
    # Each category has at most one row per calendar month, so the window partitions stay small.
    month_window = Window.partitionBy("category_key").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("category_key", year("month_start")).orderBy(
        "month_start"
    )
    with_comparisons = monthly_revenue.withColumns(
        {
            "previous_month": F.max("revenue").over(month_window.rangeBetween(-1, -1)),
            "previous_year": F.max("revenue").over(month_window.rangeBetween(-12, -12)),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )
    growth_expr = "if(previous_year > 0, double(revenue - previous_year) / double(previous_year), NULL)"
    return with_comparisons.withColumn("growth", expr(growth_expr))


def employee_ranking(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank employees by quarterly revenue within each job title. Ties share a rank."""
    star = Star(spark, source_dir, settings)
    group_keys = ["quarter_start", "employee_id"]
    sale_totals = (
        star["fact_sales"]
        .withColumn("quarter_start", quarter_start("month_start"))
        .groupBy(*group_keys, "customer_id", "sale_id")
        .agg(F.sum("total").alias("total"))
    )
    quarterly_totals = sale_totals.groupBy(*group_keys).agg(
        row_count("sale_count"),
        count_distinct("customer_id").alias("buyers"),
        coalesce_zero(sum_amounts("total")).alias("revenue"),
    )
    # Each window partition has one row per employee with that title, regardless of sales volume.
    rank_window = Window.partitionBy("quarter_start", "title_key").orderBy(
        desc("revenue")
    )
    return quarterly_totals.join(_job_title_lookup(star), "employee_id").select(
        *group_keys,
        "title_key",
        "sale_count",
        "buyers",
        "revenue",
        rank().over(rank_window).alias("rank_no"),
    )


def _job_title_lookup(star: Star) -> DataFrame:
    return star["dim_employee"].select(
        "employee_id", text_key("job_title").alias("title_key")
    )


def _sums(*count_columns: str) -> list[Column]:
    """Return sum expressions that re-aggregate the given count columns and revenue from a finer grain."""
    return [
        *(F.sum(column).alias(column) for column in count_columns),
        sum_amounts("revenue").alias("revenue"),
    ]


def _rollup_level(*levels: str) -> Column:
    """Return a ``grain`` column naming each rollup row's level, given ``levels`` from coarsest to finest."""
    return get(lit(list(reversed(levels))), bit_count(grouping_id())).alias("grain")
