"""Label each equivalence class of duplicates with its smallest id, using salting to avoid skew on large classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starwright.llm.runtime import salt, get_shuffle_partitions


def add_class_stats(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Add ``smallest_id`` and ``class_size`` columns, computed over the rows that share a non-null ``key``.

    Each class is salted across all partitions, so the final aggregation sees only one partial aggregate per
    salt. The input is read twice, so it should be materialized.
    """
    salted_df = df.withColumn(
        "salt", salt(get_shuffle_partitions(df.sparkSession), id_column)
    )
    key_window = Window.partitionBy(key)
    stats_df = salted_df.groupBy(key, "salt").agg(
        F.min(F.min(id_column)).over(key_window).alias("smallest_id"),
        F.sum(count("*")).over(key_window).alias("class_size"),
    )
    return salted_df.join(stats_df, [key, "salt"]).drop("salt")
