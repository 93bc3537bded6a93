"""Read row counts and key ranges from Parquet footers without scanning any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif
from pyspark.sql.types import StructType

from starwright.session import clone_session

# Parquet aggregate pushdown is only supported by DataSource V2.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class ParquetFooterReader:
    """Reads footer statistics in a cloned session, leaving the caller's configuration unchanged."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = clone_session(spark, _AGGREGATE_PUSHDOWN_CONF)

    def figures(
        self,
        location: str,
        schema: StructType,
        key: str | None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Return one row with the table's ``row_count`` and, given an integer ``key``, its ``min_key`` and ``max_key``."""
        # The pushed-down count is null when there are no row groups, so the column must be marked nullable.
        row_count = nullif(count("*"), lit(0))
        key_bounds = (F.min(key), F.max(key)) if key else (lit(None), lit(None))
        stats_df = self._spark.read.load(location, file_format, schema).agg(
            row_count, *key_bounds
        )
        return stats_df.toDF("row_count", "min_key", "max_key").selectExpr(
            "coalesce(row_count, 0) AS row_count",
            "bigint(min_key) AS min_key",
            "bigint(max_key) AS max_key",
        )
