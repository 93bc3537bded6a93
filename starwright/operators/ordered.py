"""Row numbering and window functions for groups that are too large for one task.

A regular window sorts a whole group in a single task. Here, large groups are range-partitioned into ordered
slices instead. Each slice is processed independently, then corrected with a one-row summary of the other
slices. Slices are materialized first because Spark resamples the range bounds each time it runs a plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from starwright.functions.columns import ColumnOrName
from starwright.functions.measures import coalesce_zero
from starwright.operators.frames import literal_table
from starwright.sources.scratch import materialize

# Session option for the hot key threshold. Groups with at most this many rows are not worth slicing.
HOT_KEY_MIN_ROWS_OPTION = "spark.starwright.hotGroupMinRows"
HOT_KEY_MIN_ROWS = 50_000

_SLICE = "_slice"
_POSITION = "_position"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def assign_surrogate_keys(
    df: DataFrame, order: Sequence[ColumnOrName], key_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive keys from ``start``. ``order`` must be unique so that the result is deterministic."""
    sliced = _slice(df, order)
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=start,
    )
    surrogate_key = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}] + {_POSITION}"
    )
    return sliced.withColumn(key_column, surrogate_key).drop(_SLICE, _POSITION)


@dataclass(frozen=True)
class WindowFunction:
    """A window function and the logic to merge its partial results across the slices of a group."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    from_others: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: ColumnOrName) -> WindowFunction:
    """Sum a non-null value from the first row of the group through the current row."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summary=F.sum(value),
        from_others=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(_START, -1)
        ),
        combine=lambda partial, correction: partial + coalesce_zero(correction),
    )


def group_sum(value: ColumnOrName) -> WindowFunction:
    """Sum a non-null value over the whole group."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=F.sum(value),
        from_others=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(_START, _END)
        )
        - sums,
        combine=lambda partial, correction: partial + coalesce_zero(correction),
    )


def last_non_null(value: ColumnOrName) -> WindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return WindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(_START, 0)
        ),
        summary=max_by(value, when(isnotnull(value), col(_POSITION))),
        from_others=lambda last_values, slice_window: last(
            last_values, ignorenulls=True
        ).over(slice_window.rowsBetween(_START, -1)),
    )


def lag(value: ColumnOrName) -> WindowFunction:
    """Get the previous row's value, or null in the group's first row. ``value`` must not be null."""
    return WindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=max_by(value, _POSITION),
        from_others=lambda last_values, slice_window: F.lag(last_values).over(
            slice_window
        ),
    )


def lead(value: ColumnOrName) -> WindowFunction:
    """Get the next row's value, or null in the group's last row. ``value`` may be null only in the first row."""
    return WindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=min_by(value, _POSITION),
        from_others=lambda first_values, slice_window: F.lead(first_values).over(
            slice_window
        ),
    )


def with_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    functions: dict[str, WindowFunction],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys``. ``order`` must be unique within a key.

    Only hot keys are sliced; the rest use a regular window. Detecting hot keys takes an extra pass over
    ``sized_by``, which must be cheap to read and have at least as many rows per key as ``df``. If it is
    omitted, ``df`` is used instead and is materialized to avoid recomputation.
    """
    if not keys:
        return _apply_sliced_windows(
            df.withColumn("_all", lit(0)), ["_all"], order, functions
        ).drop("_all")

    if sized_by is None:
        sized_by = df = materialize(df)
    hot_keys = _find_hot_keys(sized_by, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_columns = {
        name: function.within(window) for name, function in functions.items()
    }
    if not hot_keys:
        return df.withColumns(window_columns)

    if df is not sized_by:
        df = materialize(df)
    hot_keys_df = broadcast(
        literal_table(df.sparkSession, hot_keys, df.select(*keys).schema)
    )
    skewed_df = _apply_sliced_windows(
        df.join(hot_keys_df, list(keys), "left_semi"), keys, order, functions
    )
    return (
        df.join(hot_keys_df, list(keys), "left_anti")
        .withColumns(window_columns)
        .unionByName(skewed_df)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect the keys with more rows than an average shuffle partition. There are fewer such keys than partitions."""
    conf = df.sparkSession.conf
    total_rows = df.count()
    rows_per_partition = total_rows // max(
        int(conf.get("spark.sql.shuffle.partitions")), 8
    )
    threshold = max(
        rows_per_partition,
        int(conf.get(HOT_KEY_MIN_ROWS_OPTION, str(HOT_KEY_MIN_ROWS))),
    )
    if total_rows <= threshold:
        return []
    return (
        df.groupBy(*keys)
        .count()
        .where(col("count") > threshold)
        .drop("count")
        .collect()
    )


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    functions: dict[str, WindowFunction],
) -> DataFrame:
    sliced = _slice(df, [*keys, *order])
    slice_keys = [*keys, _SLICE]

    # Only one key can span each slice boundary, so at most two rows per slice are broadcast.
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    corrections = (
        sliced.groupBy(*slice_keys)
        .agg(*(function.summary.alias(name) for name, function in functions.items()))
        .withColumns(
            {
                name: function.from_others(col(name), slice_window)
                for name, function in functions.items()
            }
        )
        .withColumn("_pieces", count("*").over(slice_window.rowsBetween(_START, _END)))
        .where("_pieces > 1")
    )
    local_window = Window.partitionBy(*slice_keys).orderBy(_POSITION)
    return (
        sliced.join(broadcast(corrections), slice_keys, "left")
        .withColumns(
            {
                name: f.combine(f.within(local_window), col(name))
                for name, f in functions.items()
            }
        )
        .drop(_SLICE, _POSITION, "_pieces")
    )


def _slice(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition, sort and materialize the rows, adding a zero-based slice id and position within the slice."""
    # The lower 33 bits of this id are the row index within the partition.
    position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _POSITION: position})
    )
