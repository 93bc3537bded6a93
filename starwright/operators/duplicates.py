"""Duplicate detection and deduplication. Rows with a null match key are never treated as duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from starwright.functions.measures import row_count
from starwright.operators.grouping import first_per_key, skew_safe_join


def find_duplicates(rows: DataFrame, match_key: Column, id_column: str) -> DataFrame:
    """Return all rows with a duplicate ``match_key``, adding the lowest id in each group as ``first_id``."""
    keyed = rows.withColumn("_value", match_key).where("_value IS NOT NULL")
    groups = keyed.groupBy("_value").agg(
        F.min(id_column).alias("first_id"), row_count("_size")
    )
    return skew_safe_join(keyed, groups.where("_size > 1"), "_value").drop(
        "_value", "_size"
    )


def deduplicate(
    rows: DataFrame, match_key: Column, id_column: str, size_column: str
) -> DataFrame:
    """Keep the row with the lowest id per ``match_key``, adding the group size as ``size_column``."""
    keyed = rows.withColumn("_value", match_key).withColumn(
        "_alone", when(isnull("_value"), col(id_column))
    )
    return first_per_key(
        keyed, ["_value", "_alone"], [id_column], row_count(size_column)
    ).drop("_value", "_alone")


def move_to_survivors(rows: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    """Remap the ids in ``column`` using the (merged id, survivor id) pairs in ``merges``."""
    joined = rows.join(merges.toDF(column, "_survivor"), column, "left")
    return joined.withColumn(column, coalesce("_survivor", column)).select(
        *rows.columns
    )
