"""Salted join of rows to per-key aggregates, for skewed data where one key may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, explode, lit, sequence

from starwright.llm.runtime import salt

MAX_HOT_KEYS = 1 << 14


def salted_join(
    df: DataFrame,
    per_key_df: DataFrame,
    salt_counts: DataFrame,
    salt_columns: Sequence[str],
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join ``df`` with ``per_key_df``, salting hot keys to spread their rows across tasks.

    ``salt_counts`` has one row per key and two columns: the join key and its number of salt buckets. Rows are
    assigned to buckets by hashing ``salt_columns``. Only the ``max_hot_keys`` keys with the most buckets are
    salted, which bounds the broadcast size. Every other key is joined unsalted, and either fits in one bucket
    or accounts for at most about ``1 / max_hot_keys`` of the rows.
    """
    join_key = salt_counts.columns[0]
    hot_keys_df = broadcast(
        salt_counts.toDF(join_key, "_parts")
        .where("_parts > 1")
        .orderBy(desc("_parts"), join_key)
        .limit(max_hot_keys)
    )
    num_buckets = coalesce("_parts", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_part", salt(num_buckets, *salt_columns)
    )
    replicated_df = per_key_df.join(hot_keys_df, join_key, "left").withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts").hint("merge"), [join_key, "_part"])
        .drop("_part")
    )
