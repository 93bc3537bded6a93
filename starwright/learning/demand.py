"""Demand forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
)

from starwright.functions.measures import coalesce_zero, row_count
from starwright.plans.dimensions import get_category_keys
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.scratch import materialize

# Half-life of the exponentially weighted mean that estimates a category's weekly level.
HALF_LIFE_WEEKS = 6


def forecast_category_demand(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast daily sale lines per category for the report's last month, using earlier sales as history.

    The forecast is the category's recent weekly level multiplied by each weekday's share of weekly sales. Shares
    are pooled across all weeks and categories, because most categories are too sparse to estimate their own
    seasonality. Actuals and a naive baseline (the last week of history) are included for comparison.
    """
    star = Star(spark, source_dir, settings)
    last_day = settings.report_day
    first_day = last_day.replace(day=1)
    daily_df = materialize(
        star.sales_with(get_category_keys(star["dim_product"]))
        .groupBy("category_key", star.calendar.day().alias("day"))
        .agg(row_count("lines"))
    )
    history_df = daily_df.where(col("day") < first_day).withColumn(
        "weeks_ago", floor((datediff(lit(first_day), "day") - 1) / 7)
    )

    weekday_stats = (
        history_df.groupBy(F.weekday("day"))
        .agg(F.sum("lines"), F.max("weeks_ago"))
        .collect()
    )
    lines_by_weekday = {weekday: lines for weekday, lines, _ in weekday_stats}
    weekday_shares = [
        (lines_by_weekday.get(weekday, 0) + 1) / (sum(lines_by_weekday.values()) + 7)
        for weekday in range(7)
    ]
    history_weeks = max(
        (max_weeks_ago + 1 for _, _, max_weeks_ago in weekday_stats), default=1
    )

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weight = F.pow(lit(decay), "weeks_ago") * ((1 - decay) / (1 - decay**history_weeks))
    last_week_lines = (
        expr(f"sum(if(weeks_ago = 0 AND weekday(day) = {weekday}, lines, 0))")
        for weekday in range(7)
    )
    forecast_days = explode(sequence(lit(first_day), lit(last_day)))
    forecast_df = (
        history_df.groupBy("category_key")
        .agg(
            F.sum(weight * col("lines")).alias("weekly_level"),
            array(*last_week_lines).alias("last_week"),
        )
        .withColumn("forecast_date", forecast_days)
    )
    actual_df = daily_df.toDF("actual_category", "day", "lines")
    weekday = F.weekday("forecast_date")
    return forecast_df.join(
        actual_df,
        expr("category_key <=> actual_category AND forecast_date = day"),
        "left",
    ).select(
        "category_key",
        "forecast_date",
        coalesce_zero("lines").alias("actual_lines"),
        col("last_week")[weekday].alias("naive_lines"),
        (col("weekly_level") * lit(weekday_shares)[weekday]).alias("forecast_lines"),
    )
