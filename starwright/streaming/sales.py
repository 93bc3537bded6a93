"""Streaming jobs for sale lines, sales and shipments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    to_date,
    when,
)

from starwright.functions.dates import add_hours, partition_month, minutes_between
from starwright.functions.measures import (
    line_total,
    is_mean_out_of_range,
    sum_amounts,
    row_count,
    sales_aggregates,
)
from starwright.model import rules
from starwright.model.extracts import SALE_HEADERS, SHIPMENT_ORDERS
from starwright.model.schema import (
    FACT_SALES,
    MONTH_START,
    SALES_TOTALS,
    accumulator_fields,
)
from starwright.model.specs import BIGINT, DATE, INT, MONEY_SUM, TEXT, Field, TableSpec
from starwright.operators.changes import accumulate
from starwright.operators.checks import ERROR, SUCCESS, WARNING
from starwright.operators.frames import conform_to_schema, union_all
from starwright.operators.integrity import orphan_flag_name, flag_orphan_keys
from starwright.operators.intervals import build_id_range_filter
from starwright.plans.dimensions import get_category_keys
from starwright.plans.facts import list_sale_lines
from starwright.plans.star import Star
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.extracts import deduplicate_extract
from starwright.streaming.runner import arriving, run_stream

BATCH_NO = Field(
    "batch_no", INT, "The micro-batch that first brought the row", required=True
)
DAY_AND_CATEGORY = (
    MONTH_START,
    Field("sale_date", DATE, "Day of the sale", required=True),
    Field("category_key", TEXT, "The product's category in compared form"),
)

COUNTED_LINES = TableSpec(
    "counted_sale_lines",
    "The sale lines that the daily revenue includes, by which later copies are recognized.",
    (
        *FACT_SALES.pick("sale_line_id", "quantity", "unit_price"),
        *DAY_AND_CATEGORY,
        BATCH_NO,
    ),
    key=("sale_line_id",),
    partition_by=("month_start",),
)

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    "Sales per day and product category.",
    (*DAY_AND_CATEGORY, *accumulator_fields(SALES_TOTALS)),
    key=("month_start", "sale_date", "category_key"),
    partition_by=("month_start",),
)

# Violation conditions for incoming sale lines. Unknown products are checked separately.
LINE_QUALITY_CHECKS = {
    "null_quantity": "quantity IS NULL",
    "bad_quantity": "quantity <= 0",
    "bad_price": "unit_price <= 0",
}
VIOLATION_COUNT_COLUMNS = (*LINE_QUALITY_CHECKS, "unknown_product")

DAILY_QUALITY = TableSpec(
    "daily_line_quality",
    "Faults in the sale lines of each day's extracts.",
    (
        MONTH_START,
        Field("received_date", DATE, "Day of the extracts", required=True),
        *accumulator_fields(
            (
                Field("row_count", BIGINT, "Lines received, copies included"),
                *(
                    Field(column, BIGINT, "Lines with this fault")
                    for column in VIOLATION_COUNT_COLUMNS
                ),
                Field("priced_lines", BIGINT, "Lines that have a total"),
                Field("revenue", MONEY_SUM, "Sum of those totals"),
            )
        ),
    ),
    key=("month_start", "received_date"),
    partition_by=("month_start",),
)

SEEN_SALES = TableSpec(
    "seen_sales",
    "The sales that have arrived, by month of sale.",
    (*SALE_HEADERS.pick("sale_id", "customer_id", "sold_at"), MONTH_START),
    key=("sale_id",),
    partition_by=("month_start",),
)
SEEN_SHIPMENTS = TableSpec(
    "seen_shipments",
    "The shipment orders that have arrived, by month of shipping.",
    (*SHIPMENT_ORDERS.pick("shipment_order_id", "sale_id", "shipped_at"), MONTH_START),
    key=("shipment_order_id",),
    partition_by=("month_start",),
)
PROMPT_SHIPMENTS = SEEN_SHIPMENTS.variant(
    "prompt_shipments",
    *SALE_HEADERS.pick("customer_id", "sold_at"),
    Field("wait_minutes", INT, "Whole minutes from the sale to its shipping"),
    description="The shipment orders that left soon after their sale.",
)


def stream_fact_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append incoming sale lines to the sales fact, including late arrivals and skipping duplicates."""

    def append_facts(star: Star, lines: DataFrame, batch_no: int) -> None:
        facts = star.sales_facts(
            deduplicate_extract("sale_details", lines),
            build_id_range_filter(lines, "sale_id"),
        )
        star.warehouse.append_new(
            FACT_SALES,
            conform_to_schema(
                star.like_stored(FACT_SALES, facts), FACT_SALES, settings.as_of
            ),
        )

    star = Star(spark, source_dir, settings).pinned()
    run_stream(star, FACT_SALES.name, arriving(star, "sale_details"), append_facts)
    return list_sale_lines(star.warehouse.read(FACT_SALES))


def stream_daily_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain revenue per day and category. Late lines update the totals for their sale date."""

    def upsert_daily_revenue(star: Star, lines: DataFrame, batch_no: int) -> None:
        categories = get_category_keys(star["dim_product"])
        facts = star.sales_facts(
            deduplicate_extract("sale_details", lines),
            build_id_range_filter(lines, "sale_id"),
            categories,
        )
        facts = facts.withColumns(
            {"sale_date": to_date("sold_at"), "batch_no": lit(batch_no)}
        )
        partition_filter = star.warehouse.append_new(COUNTED_LINES, facts)
        new_lines = star.warehouse.read(COUNTED_LINES).where(
            partition_filter & (col("batch_no") == batch_no)
        )
        totals = (
            new_lines.withColumn("total", line_total())
            .groupBy(*DAILY_REVENUE.key)
            .agg(*sales_aggregates())
        )
        star.warehouse.merge(
            DAILY_REVENUE,
            totals,
            partial(accumulate, keys=DAILY_REVENUE.key, batch_no=batch_no),
        )

    star = Star(spark, source_dir, settings)
    run_stream(
        star, DAILY_REVENUE.name, arriving(star, "sale_details"), upsert_daily_revenue
    )
    return star.warehouse.read(DAILY_REVENUE).select(
        "sale_date", "category_key", "line_count", "units", "revenue"
    )


def stream_quality_checks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run data quality checks on incoming sale lines, including duplicates, and report an outcome per received date.

    The outcome is an error if any line fails a check; otherwise it is a warning if the mean line total is out of range.
    """
    (product_fk,) = FACT_SALES.foreign_keys("product_id")

    def upsert_quality_counts(star: Star, lines: DataFrame, batch_no: int) -> None:
        date_columns = {
            "month_start": partition_month("received_at"),
            "received_date": to_date("received_at"),
        }
        counts = (
            flag_orphan_keys(lines, star, [product_fk])
            .withColumns({**date_columns, "total": line_total()})
            .groupBy(*date_columns)
            .agg(
                row_count(),
                *(
                    expr(f"count_if({condition}) AS {check_name}")
                    for check_name, condition in LINE_QUALITY_CHECKS.items()
                ),
                expr(
                    f"count_if(product_id IS NULL OR {orphan_flag_name(product_fk)}) AS unknown_product"
                ),
                count("total").alias("priced_lines"),
                sum_amounts("total").alias("revenue"),
            )
        )
        star.warehouse.merge(
            DAILY_QUALITY,
            counts,
            partial(accumulate, keys=DAILY_QUALITY.key, batch_no=batch_no),
        )

    star = Star(spark, source_dir, settings)
    run_stream(
        star, DAILY_QUALITY.name, arriving(star, "sale_details"), upsert_quality_counts
    )
    mean_out_of_range = is_mean_out_of_range(
        "revenue", "priced_lines", *rules.MEAN_TOTAL_BOUNDS
    )
    return star.warehouse.read(DAILY_QUALITY).select(
        "received_date",
        "row_count",
        *VIOLATION_COUNT_COLUMNS,
        expr("try_divide(double(revenue), priced_lines) AS mean_total"),
        when(greatest(*VIOLATION_COUNT_COLUMNS) > 0, ERROR)
        .when(mean_out_of_range, WARNING)
        .otherwise(SUCCESS)
        .alias("outcome"),
    )


def stream_sales_to_shipments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    within_hours: int = 72,
) -> DataFrame:
    """Join the sales and shipments streams, keeping orders shipped within ``within_hours`` of the sale.

    Either side may arrive first, so both are persisted. Each batch is joined against only the monthly
    partitions of the other side that overlap its join window.
    """

    def join_within_window(sales: DataFrame, shipments: DataFrame) -> DataFrame:
        is_within_window = col("shipped_at").between(
            col("sold_at"), add_hours("sold_at", lit(within_hours))
        )
        joined_df = shipments.join(sales.drop("month_start"), "sale_id").where(
            is_within_window
        )
        return joined_df.withColumn(
            "wait_minutes", minutes_between("sold_at", "shipped_at")
        )

    def process_batch(star: Star, events: DataFrame, batch_no: int) -> None:
        warehouse = star.warehouse
        sales = events.where("sold_at IS NOT NULL").select(*SEEN_SALES.columns)
        shipments = events.where("shipped_at IS NOT NULL").select(
            *SEEN_SHIPMENTS.columns
        )
        first_month, last_month = (
            partition_month(add_hours("event_time", lit(sign * within_hours)))
            for sign in (-1, 1)
        )
        months = (
            events.select(
                explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))
            )
            .distinct()
            .collect()
        )
        partition_filter = col("month_start").isin([month for (month,) in months])

        seen_sales, seen_shipments = (
            warehouse.read(spec).where(partition_filter)
            for spec in (SEEN_SALES, SEEN_SHIPMENTS)
        )
        matched_df = union_all(
            [
                join_within_window(seen_sales.unionByName(sales), shipments),
                join_within_window(sales, seen_shipments),
            ]
        )

        def append_deduplicated(spec: TableSpec, df: DataFrame) -> None:
            warehouse.append_new(
                spec, df.dropDuplicates(list(spec.key)), partition_filter
            )

        writes = {
            PROMPT_SHIPMENTS: matched_df,
            SEEN_SALES: sales,
            SEEN_SHIPMENTS: shipments,
        }
        run_in_parallel(
            spark,
            [partial(append_deduplicated, spec, df) for spec, df in writes.items()],
        )

    star = Star(spark, source_dir, settings)
    events = (
        union_all([arriving(star, "sale_headers"), arriving(star, "shipment_orders")])
        .withColumn("event_time", coalesce("sold_at", "shipped_at"))
        .dropna(subset=["sale_id", "event_time"])
        .withColumn("month_start", partition_month("event_time"))
        .select(
            "event_time", *dict.fromkeys(SEEN_SALES.columns + SEEN_SHIPMENTS.columns)
        )
    )
    run_stream(star, PROMPT_SHIPMENTS.name, events, process_batch)
    return star.warehouse.read(PROMPT_SHIPMENTS).select(
        "shipment_order_id",
        "sale_id",
        "customer_id",
        "sold_at",
        "shipped_at",
        "wait_minutes",
    )
