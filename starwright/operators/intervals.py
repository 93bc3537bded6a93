"""Range predicates for data skipping: cover a batch's ids with a few intervals so scans can prune files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    signum,
)

MAX_INTERVALS = 32

# With 64 doublings on each side of the median, there are at most 8,193 buckets regardless of the number of ids.
_CELLS_PER_DOUBLING = 64


@dataclass(frozen=True)
class IdIntervals:
    """Sorted, disjoint intervals of 64-bit integers with inclusive bounds."""

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def covering(
        cls,
        df: DataFrame,
        column: str,
        median_id: int | None = None,
        limit: int = MAX_INTERVALS,
    ) -> Self:
        """Build at most ``limit`` intervals covering all non-null values of a column, split at the widest gaps.

        Ids are first aggregated into log-scale buckets by distance from the ``approx_median_id``, which takes an
        extra pass unless ``median_id`` is given. This keeps the resolution high for most of the batch, even if
        it contains outliers such as old or invalid ids.
        """
        if (
            median_id is None
            and (median_id := df.agg(approx_median_id(column)).first()[0]) is None
        ):
            return cls(())
        distance = col(column).cast("double") - float(median_id)
        bucket = signum(distance) * ceil(
            _CELLS_PER_DOUBLING * log2(1 + F.abs(distance))
        )
        bucket_bounds = (
            df.where(isnotnull(column))
            .groupBy(bucket)
            .agg(F.min(column), F.max(column))
        )
        buckets = sorted((low, high) for _, low, high in bucket_bounds.collect())
        split_points = nlargest(
            limit - 1,
            range(1, len(buckets)),
            key=lambda i: buckets[i][0] - buckets[i - 1][1],
        )
        index_ranges = pairwise([0, *sorted(split_points), len(buckets)])
        return cls(
            tuple(
                (buckets[start][0], buckets[end - 1][1]) for start, end in index_ranges
            )
        )

    def __bool__(self) -> bool:
        return bool(self.bounds)

    def hold(self, column: str) -> Column:
        """Return a predicate for ``column`` being in any interval. It can be pushed down to Parquet statistics."""
        if not self.bounds:
            return lit(False)
        outer_bounds = [(self.bounds[0][0], self.bounds[-1][1])]
        return expr(
            f"{_range_predicate_sql(column, outer_bounds)} AND {_range_predicate_sql(column, self.bounds)}"
        )


def approx_median_id(column: str) -> Column:
    """Return the approximate median aggregate that ``IdIntervals.covering`` centers its buckets on."""
    return percentile_approx(column, 0.5, 100)


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate that matches every value of ``column`` in ``df``, with few false positives."""
    return IdIntervals.covering(df, column).hold(column)


def _range_predicate_sql(column: str, bounds: Sequence[tuple[int, int]]) -> str:
    if len(bounds) == 1:
        return f"({column} >= {bounds[0][0]}L AND {column} <= {bounds[0][1]}L)"
    mid = len(bounds) // 2
    return f"({_range_predicate_sql(column, bounds[:mid])} OR {_range_predicate_sql(column, bounds[mid:])})"
