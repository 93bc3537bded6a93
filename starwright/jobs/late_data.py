"""Incremental loads that handle late-arriving sale lines and products, with no limit on lateness."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, to_date

from starwright.functions.dates import timestamp_ntz_literal
from starwright.functions.measures import sum_amounts, row_count, sales_aggregates
from starwright.jobs.incremental import stored_by
from starwright.model.extracts import SALE_DETAILS
from starwright.model.schema import (
    NUM_BUCKETS,
    FACT_SALES,
    MONTH_START,
    SALES_TOTALS,
    accumulator_fields,
)
from starwright.model.specs import DATE, INT, Field, TableSpec
from starwright.operators.changes import accumulate, apply_increment
from starwright.operators.frames import conform_to_schema, union_all
from starwright.operators.grouping import skew_safe_join
from starwright.plans.increments import extract_by_arrival
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.control import Watermark, IncrementalRun
from starwright.sources.scratch import staged

PENDING_LINES = SALE_DETAILS.variant(
    "waiting_sale_lines",
    description="Sale lines whose product isn't known yet.",
    has_copies=False,
    buckets=NUM_BUCKETS,
)
LOADED_LINES = SALE_DETAILS.variant(
    "loaded_sale_lines",
    Field("loaded_run", INT, "The run that knew the line's product", required=True),
    description="Sale lines whose product is known.",
    has_copies=False,
    partition_by=("loaded_run",),
)

SALES_BY_DAY = FACT_SALES.variant(
    "sales_by_day",
    Field("sale_date", DATE, "Day of the sale, which names its folder", required=True),
    description="The sales fact with a folder per day, so that single days can be replaced.",
    partition_by=("month_start", "sale_date"),
)

SALES_SUMMARY = TableSpec(
    "monthly_product_sales",
    "Sales per month and product.",
    (MONTH_START, *FACT_SALES.pick("product_id"), *accumulator_fields(SALES_TOTALS)),
    key=("month_start", "product_id"),
    partition_by=("month_start",),
)


def retry_late_products(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Defer sale lines with an unknown product, and load them in the run in which the product arrives.

    The first run checks all lines against the product catalog. Later runs also use the product changes visible
    to them, and retry only the pending lines. Returns every line with its ``loaded_run``, null while pending.
    """
    star = Star(spark, source_dir, settings)
    sources, warehouse = star.sources, star.warehouse

    def load_increment(run: IncrementalRun) -> Watermark:
        is_current_run = col("loaded_run") == run.number
        product_ids_df = sources["products"].select("product_id")
        if run.number > 1:
            product_ids_df = product_ids_df.union(
                sources.raw("product_changes").where(run.sees()).select("product_id")
            ).distinct()

        def flag_known_products(df: DataFrame, flag_name: str) -> DataFrame:
            return skew_safe_join(
                df,
                product_ids_df.withColumn(flag_name, lit(True)),
                "product_id",
                "left",
            )

        def load_matched_lines(flagged_df: DataFrame) -> None:
            matched_df = flagged_df.where("known").withColumn(
                "loaded_run", lit(run.number)
            )
            warehouse.append_new(LOADED_LINES, matched_df, among=is_current_run)

        # Load lines before deleting them from the pending table, so a failure in between loses no data.
        if warehouse.has(PENDING_LINES.name):
            load_matched_lines(
                flag_known_products(warehouse.read(PENDING_LINES), "known")
            )
            warehouse.delete(PENDING_LINES, flag_known_products)

        run_without_cutoff = replace(run, at=settings.run_times[-1], cutoff=None)
        increment = extract_by_arrival(
            sources, "sale_details", run_without_cutoff, star.control
        )
        if increment.progress:
            with staged(flag_known_products(increment.rows, "known")) as new_lines_df:
                load_matched_lines(new_lines_df)
                warehouse.append_new(
                    PENDING_LINES,
                    new_lines_df.where("known IS NULL"),
                    increment.id_range,
                )
        return run.done(
            warehouse.read(LOADED_LINES).where(is_current_run).count(),
            **increment.progress,
        )

    star.control.catch_up(LOADED_LINES.name, settings.run_times, load_increment)
    lines_df = union_all([warehouse.read(LOADED_LINES), warehouse.read(PENDING_LINES)])
    return lines_df.select("sale_line_id", "sale_id", "product_id", "loaded_run")


def backfill_late_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update ``sales_by_day``, overwriting only the daily partitions that have new or late-arriving lines.

    The initial load is as of the second-to-last run. Returns each day's revenue and its row counts before and
    after the last run.
    """
    star = Star(spark, source_dir, settings).pinned()

    def load_increment(run: IncrementalRun) -> Watermark:
        increment = extract_by_arrival(star.sources, "sale_details", run, star.control)
        sales_df = star.sales_facts(increment.rows, increment.sale_range)
        facts_df = conform_to_schema(
            sales_df.withColumn("sale_date", to_date("sold_at")), SALES_BY_DAY, run.at
        )
        star.warehouse.merge(
            SALES_BY_DAY, facts_df, partial(apply_increment, key="sale_line_id")
        )
        return run.done(
            stored_by(star, SALES_BY_DAY, run, increment.id_range), **increment.progress
        )

    star.control.catch_up(SALES_BY_DAY.name, settings.run_times[-2:], load_increment)
    loaded_in_last_run = col("loaded_at") == timestamp_ntz_literal(
        settings.run_times[-1]
    )
    return (
        star.warehouse.read(SALES_BY_DAY)
        .groupBy("sale_date")
        .agg(
            count_if(~loaded_in_last_run).alias("rows_before"),
            row_count("rows_after"),
            sum_amounts("total").alias("revenue"),
            bool_or(loaded_in_last_run).alias("rewritten"),
        )
    )


def maintain_sales_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge each run's sales into ``monthly_product_sales``, attributing late lines to the month of the sale.

    Reads only the batch and the summary rows for the affected months, never the historical facts.
    """
    star = Star(spark, source_dir, settings)

    def load_increment(run: IncrementalRun) -> Watermark:
        increment = extract_by_arrival(star.sources, "sale_details", run, star.control)
        batch_df = (
            star.sales_facts(increment.rows, increment.sale_range)
            .groupBy(*SALES_SUMMARY.key)
            .agg(*sales_aggregates())
        )
        star.warehouse.merge(
            SALES_SUMMARY,
            batch_df,
            partial(accumulate, keys=SALES_SUMMARY.key, batch_no=run.number),
        )
        merged_df = star.warehouse.read(SALES_SUMMARY).where(
            col("last_batch") == run.number
        )
        upsert_counts = merged_df.selectExpr(
            "count_if(earlier.line_count IS NULL)", "count(earlier.line_count)"
        ).first()
        return run.done(*upsert_counts, **increment.progress)

    star.control.catch_up(SALES_SUMMARY.name, settings.run_times, load_increment)
    return star.warehouse.read(SALES_SUMMARY).drop("earlier")
