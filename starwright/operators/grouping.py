"""Per-group row selection and joins that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with ``extra_aggs`` computed over all rows of the key.

    Tied rows must be exact duplicates, and ``order_by`` must not be null. This uses an aggregation rather
    than a window, so each task shuffles only one row per key, regardless of its input size.
    """
    return _select_row_per_key("max_by", df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_per_key`` for the requirements."""
    return _select_row_per_key("min_by", df, keys, order_by, extra_aggs)


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``rank_no``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_members(
    totals: DataFrame, dimension: DataFrame, key: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the ``top_n_rows`` of totals joined to a dimension. Attributes are joined only to the top rows."""
    top_totals = (
        totals.join(dimension.select(key), key).orderBy(*order_by).limit(n).distinct()
    )
    return top_n_rows(broadcast(top_totals).join(dimension, key), n, *order_by)


def skew_safe_join(
    df: DataFrame, per_key_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame that was just aggregated or joined on the same keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. ``per_key_df`` is
    already partitioned by the join keys and would not be shuffled, so it is rebalanced first.
    """
    return df.join(
        per_key_df.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # One aggregate per column lets Spark use hash aggregation for numeric rows ordered by a single column.
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    aggs = [
        expr(f"{agg_func}(`{column}`, {sort_key}) AS `{column}`")
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*aggs, *extra_aggs)
