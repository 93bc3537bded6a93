"""Publish tables to a Spark catalog database, where any session can query and append to them by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.model.specs import TableSpec
from starwright.sources.scratch import COMPRESSION


class CatalogTables:
    """Manages the published tables of a database. Each table is stored in its own subfolder under ``folder``."""

    def __init__(self, spark: SparkSession, database: str, folder: str) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a database name")
        self.spark = spark
        self.database = database.lower()
        self._folder = f"{folder}/{self.database}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_database(self, description: str) -> None:
        """Create the database if it doesn't exist."""
        clauses = f"COMMENT {_quote_sql_string(description)} LOCATION {_quote_sql_string(self._folder)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` {clauses}")

    def publish(self, spec: TableSpec, df: DataFrame, arranged: bool = False) -> None:
        """Create or replace a table with its declared schema, constraints, descriptions and partitioning.

        An existing table that wasn't created by this method is never overwritten. Set ``arranged`` when ``df``
        is read from files with the same partitioning, to write it without a shuffle.
        """
        qualified_name = self.name(spec.name)
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.table(qualified_name).schema[0].metadata.get("table")
            != spec.name
        ):
            raise FileExistsError(
                f"{qualified_name} exists, and isn't a published table"
            )
        cols_with_metadata = (
            col(field.name).alias(
                field.name,
                metadata={k: v for k, v in field.metadata.items() if v is not None},
            )
            for field in spec.schema
        )
        df = _rebalance_by_partition(spec, df, arranged).select(*cols_with_metadata)
        writer = df.write.options(
            partitionOverwriteMode="static", compression=COMPRESSION
        )
        writer.saveAsTable(
            qualified_name,
            "parquet",
            "overwrite",
            list(spec.partition_by),
            path=f"{self._folder}/{spec.name}",
        )
        self.spark.sql(
            f"COMMENT ON TABLE {qualified_name} IS {_quote_sql_string(spec.description)}"
        )

    def append(self, spec: TableSpec, df: DataFrame, arranged: bool = False) -> None:
        """Append rows to a published table. Sessions that have already read it need ``REFRESH TABLE`` to see them."""
        qualified_name = self.name(spec.name)
        _rebalance_by_partition(spec, df, arranged).select(
            *self.spark.table(qualified_name).columns
        ).write.insertInto(qualified_name)


def _rebalance_by_partition(
    spec: TableSpec, df: DataFrame, arranged: bool
) -> DataFrame:
    return (
        df.to(spec.schema)
        if arranged
        else df.to(spec.schema).hint("rebalance", *spec.partition_by)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
