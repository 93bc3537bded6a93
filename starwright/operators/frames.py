"""Helpers for creating, combining and conforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.functions.dates import timestamp_ntz_literal
from starwright.model.specs import LOAD_TIME, Field, TableSpec


class TableProvider(Protocol):
    """An object that looks up tables by name, such as a dict of DataFrames."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from configuration rows. Uses Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df if records else df.limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables with ``union_all``, prepending a ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``table_name`` and ``row_count``, scanning all tables in a single stage."""
    table_ids = union_all(
        df.selectExpr(f"{index}L AS id") for index, df in enumerate(tables.values())
    )
    # Add one dummy row per table so that empty tables still appear in the result.
    counts = (
        table_ids.union(table_ids.sparkSession.range(0, len(tables), numPartitions=1))
        .groupBy("id")
        .count()
    )
    return counts.select(
        lit(list(tables))[col("id")].alias("table_name"), expr("count - 1 AS row_count")
    )


def default_value(field: Field, load_time: datetime) -> Column:
    """Return the default value for a column that a load omits."""
    return (
        timestamp_ntz_literal(load_time)
        if field.default == LOAD_TIME
        else lit(field.default)
    )


def conform_to_schema(
    rows: DataFrame, spec: TableSpec, load_time: datetime
) -> DataFrame:
    """Select, reorder and cast columns to match the table's schema.

    Missing columns are filled with their default, or null; explicit nulls are preserved. A value that
    doesn't fit its type fails the job, whether or not the session is in ANSI mode.
    """
    input_columns = set(rows.columns)
    defaults = {
        field.name: default_value(field, load_time)
        for field in spec.fields
        if field.name not in input_columns
    }
    return rows.withColumns(defaults).to(spec.schema)


def preview_table(
    rows: DataFrame, order_by: Sequence[str], num_rows: int = 3
) -> DataFrame:
    """Return the first ``num_rows`` rows as JSON strings in a ``sample`` column."""
    first_rows = rows.orderBy(*order_by).limit(num_rows)
    return first_rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("sample")
    )
