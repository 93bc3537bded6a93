"""Cleansing steps for the star schema tables. Each step is idempotent and preserves nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from starwright.functions.text import (
    normalize_email,
    normalize_phone,
    standard_category,
    standard_city,
)
from starwright.model import rules
from starwright.model.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SHIPMENTS,
    raw,
)
from starwright.model.specs import TableSpec
from starwright.operators.repairs import apply_repairs


def clean_products(products: DataFrame) -> DataFrame:
    """Standardize categories, then repair prices that are implausible for their category."""
    return apply_repairs(
        products.withColumn("category", standard_category("category")),
        rules.PRICE_REPAIRS,
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Normalize emails, phone numbers and city names."""
    return customers.withColumns(
        {
            "email": normalize_email("email"),
            "phone": normalize_phone("phone"),
            "city": standard_city("city"),
        }
    )


def clean_stock(readings: DataFrame) -> DataFrame:
    """Replace negative and implausibly high quantities."""
    return apply_repairs(readings, rules.STOCK_REPAIRS)


def clean_durations(shipments: DataFrame) -> DataFrame:
    """Replace outliers in estimated hours, then in actual hours. Cost and date keys are left unchanged."""
    return apply_repairs(shipments, rules.DURATION_REPAIRS)


# Maps each table to the columns that cleansing may modify and its cleansing function.
CLEANSING_STEPS = {
    DIM_PRODUCT: (("category", "price"), clean_products),
    DIM_CUSTOMER: (("email", "phone", "city"), clean_customers),
    FACT_INVENTORY: (("quantity",), clean_stock),
    FACT_SHIPMENTS: (("estimated_hours", "actual_hours"), clean_durations),
}


def cleansed(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Apply the table's cleansing step, if any, saving the originals of changed values in the ``raw`` columns."""
    if spec not in CLEANSING_STEPS:
        return rows
    columns, clean_fn = CLEANSING_STEPS[spec]
    raw_columns = {raw(column): column for column in columns}
    rows = clean_fn(
        uncleansed(spec, rows).withColumns(
            {raw_col: col(column) for raw_col, column in raw_columns.items()}
        )
    )
    return rows.withColumns(
        {
            raw_col: expr(f"if({raw_col} <=> {column}, NULL, {raw_col})")
            for raw_col, column in raw_columns.items()
        }
    )


def uncleansed(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Restore a table's original source values and drop the ``raw`` columns."""
    columns = CLEANSING_STEPS[spec][0] if spec in CLEANSING_STEPS else ()
    if not columns or raw(columns[0]) not in rows.columns:
        return rows
    return rows.withColumns(
        {column: coalesce(raw(column), column) for column in columns}
    ).drop(*map(raw, columns))
