"""Full loads: stage the extracts, then create and populate the star schema. Reruns overwrite the previous load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name
from pyspark.sql.types import StructType

from starwright.functions.measures import sum_amounts, row_count
from starwright.jobs.calendar import append_days
from starwright.jobs.members import add_shipping_locations
from starwright.model.extracts import EXTRACTS
from starwright.model.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    FACTS,
    LOADED_AT,
    PRIMARY_SOURCES,
    STAR_TABLES,
)
from starwright.model.specs import TableSpec
from starwright.operators.frames import count_rows, literal_table, union_with_table_name
from starwright.plans.star import Star
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings

# Columns selected from each dimension for the member listing, in addition to its id.
MEMBER_COLUMNS = {
    "dim_date": ["string(date) AS member_name"],
    "dim_product": ["product_key AS business_key", "product_name AS member_name"],
    "dim_customer": [
        "customer_key AS business_key",
        "customer_name AS member_name",
        "email",
        "phone",
        "country",
    ],
    "dim_employee": [
        "employee_key AS business_key",
        "employee_name AS member_name",
        "email",
        "phone",
    ],
    "dim_supplier": [
        "supplier_key AS business_key",
        "supplier_name AS member_name",
        "phone",
    ],
    "dim_carrier": [
        "carrier_key AS business_key",
        "carrier_name AS member_name",
        "email",
        "phone",
    ],
    "dim_location": ["city AS member_name", "country"],
    "dim_shipment_status": ["status_name AS member_name"],
}


def create_star_schema(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create empty star schema tables, skipping any that already exist.

    The files use the declared types and store keys, defaults and constraints as column metadata. Returns one
    row per table, with its current row count and the row count of its primary source extract.
    """
    star = Star(spark, source_dir, settings)
    specs = STAR_TABLES.values()
    created_flags = run_in_parallel(
        spark, [partial(star.warehouse.create, spec) for spec in specs]
    )
    metadata_df = literal_table(
        spark,
        [
            (
                spec.name,
                created,
                len(spec.fields),
                spec.key,
                len(spec.foreign_keys()),
                PRIMARY_SOURCES.get(spec.name),
            )
            for spec, created in zip(specs, created_flags)
        ],
        "table_name string, created boolean, column_count int, primary_key array<string>,"
        " foreign_key_count int, source_table string",
    )
    target_counts = count_rows({spec.name: star.warehouse.read(spec) for spec in specs})
    source_counts = count_rows(
        {table: star.sources.raw(source) for table, source in PRIMARY_SOURCES.items()}
    )
    return metadata_df.join(target_counts, "table_name").join(
        source_counts.toDF("table_name", "source_rows"), "table_name", "left"
    )


def stage_source_tables(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate each extract, write it to ``staged_<table>``, and return control counts.

    The job fails before writing anything if an extract has a missing column or a type mismatch.
    """
    star = Star(spark, source_dir, settings)
    star.sources.verify(EXTRACTS)

    def stage_extract(extract: TableSpec) -> DataFrame:
        spec = extract.variant(f"staged_{extract.name}", LOADED_AT, has_copies=False)
        staged_df = star.store(spec, star.sources[extract.name])
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in extract.columns
        )
        return staged_df.selectExpr(
            "count(*) AS rows_staged",
            f"{null_count_sql} AS null_cells",
            f"max({spec.key[0]}) AS max_id",
        )

    staged_stats = run_in_parallel(
        spark, [partial(stage_extract, extract) for extract in EXTRACTS.values()]
    )
    source_counts = count_rows(
        {table: star.sources.raw(table) for table in EXTRACTS}
    ).toDF("table_name", "rows_read")
    return source_counts.join(
        union_with_table_name(dict(zip(EXTRACTS, staged_stats))), "table_name"
    )


def load_dimensions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load all eight dimensions without cleansing and return their stored members.

    Dates and locations referenced by stored facts keep their surrogate keys, and new ones are appended.
    Use ``extend_calendar`` to load the facts for the new dates.
    """
    star = Star(spark, source_dir, settings)
    _load_preserving_surrogate_keys(star, DIMENSIONS)
    member_dfs = {
        spec.name: star[spec.name].selectExpr(
            f"bigint({spec.key[0]}) AS member_id", *MEMBER_COLUMNS[spec.name]
        )
        for spec in DIMENSIONS
    }
    return union_with_table_name(member_dfs).select(
        "table_name",
        "member_id",
        "business_key",
        "member_name",
        "email",
        "phone",
        "country",
    )


def load_dim_product(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load only the product dimension and return it with all its attributes."""
    return Star(spark, source_dir, settings).load(DIM_PRODUCT)


def load_dim_customer(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load only the customer dimension and return it with all its attributes."""
    return (
        Star(spark, source_dir, settings)
        .load(DIM_CUSTOMER)
        .drop("is_inferred", "completed_at", "stand_ins")
    )


def load_dim_supplier(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load only the supplier dimension and return it with all its attributes."""
    return Star(spark, source_dir, settings).load(DIM_SUPPLIER)


def load_dim_location(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the location dimension from shipping addresses and route endpoints, with regions and dense surrogate keys.

    If a stored shipment fact references the dimension, existing keys are preserved and new locations are appended.
    """
    star = Star(spark, source_dir, settings)
    _load_preserving_surrogate_keys(star, [DIM_LOCATION])
    return star[DIM_LOCATION.name].select(
        "location_id", "city", "postal_code", "country", "region"
    )


def load_facts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the three fact tables, uncleansed, against the stored dimensions and return monthly control totals."""
    star = Star(spark, source_dir, settings)
    star.load_missing(
        field.references for fact in FACTS for field in fact.fields if field.references
    )
    star.load_all(FACTS)

    units = F.sum("quantity").alias("units")
    measures = {
        FACT_SALES.name: [units, sum_amounts("total").alias("amount")],
        FACT_INVENTORY.name: [units],
        FACT_SHIPMENTS.name: [sum_amounts("cost").alias("amount")],
    }
    counts = [row_count(), count_distinct("product_id").alias("product_count")]
    totals = {
        fact: star[fact].groupBy("month_start").agg(*counts, *sums)
        for fact, sums in measures.items()
    }
    return union_with_table_name(totals)


def load_fact_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load one fact row per sale line whose date, product, customer and employee all match their dimensions."""
    return (
        Star(spark, source_dir, settings)
        .load(FACT_SALES)
        .drop("sold_at", "month_start")
    )


def load_fact_inventory(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load one fact row per inventory reading of a known product, leaving its quantity unadjusted."""
    return (
        Star(spark, source_dir, settings)
        .load(FACT_INVENTORY)
        .drop("updated_at", "month_start")
    )


def load_fact_shipments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the shipment fact, with status code, cost, and estimated and actual delivery."""
    return (
        Star(spark, source_dir, settings)
        .load(FACT_SHIPMENTS)
        .drop("loaded_at", "month_start")
    )


def write_clustered_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the sales fact partitioned by month and clustered by product and customer for fast lookups.

    Each file covers a narrow range of both ids, so partition pruning, Parquet statistics and Bloom filters take the
    place of indexes. Returns the stored totals per month and product.
    """
    star = Star(spark, source_dir, settings)
    sales_df = star.store(FACT_SALES, star.load_plan(FACT_SALES), clustered=True)
    return sales_df.groupBy("month_start", "product_id").agg(
        row_count("line_count"),
        sum_amounts("total").alias("revenue"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
    )


def cluster_facts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recluster the three stored fact tables for fast lookups, similar to an index rebuild after many loads.

    Monthly partitions that are unchanged since the last clustering are skipped. Returns row and file counts per
    fact table and month.
    """
    star = Star(spark, source_dir, settings)
    star.load_missing(FACTS)
    run_in_parallel(spark, [partial(star.warehouse.cluster, fact) for fact in FACTS])
    file_col = input_file_name().alias("file")
    facts_df = union_with_table_name(
        {fact.name: star[fact.name].select("month_start", file_col) for fact in FACTS}
    )
    return facts_df.groupBy("table_name", "month_start").agg(
        row_count(), count_distinct("file").alias("file_count")
    )


def export_sales_flat(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the sales fact and its dimensions as the denormalized table ``sales_flat`` for reporting tools."""
    star = Star(spark, source_dir, settings)
    dates_df = star["dim_date"].selectExpr(
        "date_key", "date AS sale_date", "quarter_label", "is_holiday"
    )
    dimension_dfs = (
        star["dim_product"].select(
            "product_id", "product_key", "product_name", "category"
        ),
        star["dim_customer"].select(
            "customer_id", "customer_key", "customer_name", "city"
        ),
        star["dim_employee"].select("employee_id", "employee_key", "employee_name"),
    )
    attributes = [
        field
        for dimension in (dates_df, *dimension_dfs)
        for field in dimension.schema[1:]
    ]
    line_id, *measures = (
        FACT_SALES.schema[column] for column in ("sale_line_id", "quantity", "total")
    )
    flat_df = star.sales_with(*dimension_dfs).join(dates_df, "date_key")
    return star.warehouse.save(
        "sales_flat",
        flat_df.to(StructType([line_id, *attributes, *measures])),
        file_format,
    )


def _load_preserving_surrogate_keys(star: Star, specs: Sequence[TableSpec]) -> None:
    """Load dimensions, appending to those whose surrogate keys a stored fact references rather than rekeying them."""
    appenders = {DIM_DATE: append_days, DIM_LOCATION: add_shipping_locations}
    is_loaded = star.warehouse.is_loaded
    referenced_dims = {
        field.references
        for fact in FACTS
        if is_loaded(fact.name)
        for field in fact.fields
    }
    append_only_dims = [
        spec
        for spec in specs
        if spec in appenders and spec in referenced_dims and is_loaded(spec.name)
    ]
    star.load_all(spec for spec in specs if spec not in append_only_dims)
    for spec in append_only_dims:
        appenders[spec](star)
