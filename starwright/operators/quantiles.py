"""Exact order statistics, computed without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from starwright.functions.measures import row_count
from starwright.operators.ordered import group_sum, running_sum, with_window_functions

LOWER_MEDIAN = "(n + 1) div 2"
UPPER_MEDIAN = "n div 2 + 1"


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return, per key, the non-null count ``n`` and the values at the given ranks in ascending order.

    ``ranks`` maps each output column to a SQL expression over ``n`` that gives a 1-based rank. Equal values
    are counted before the shuffle, and the ranks are looked up in the cumulative counts.
    """
    histogram = (
        df.where(isnotnull(column)).groupBy(*keys, column).agg(row_count("_ties"))
    )
    ranked = with_window_functions(
        histogram,
        keys,
        [column],
        {"_up_to": running_sum("_ties"), "n": group_sum("_ties")},
    )
    aggs = (
        expr(f"min({column}) FILTER (WHERE _up_to >= {rank}) AS {name}")
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
