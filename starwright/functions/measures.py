"""Monetary arithmetic and aggregates shared by most sales reports. All amounts use exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starwright.functions.columns import ColumnOrName, as_column
from starwright.model.specs import MONEY_SUM


def line_total() -> Column:
    """Return quantity times unit price, in a type wide enough to avoid overflow."""
    return expr("quantity * unit_price")


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts. Returns null if there are none."""
    return F.sum(amount).cast(MONEY_SUM.simpleString())


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def row_count(name: str = "row_count") -> Column:
    """Count the rows in a group."""
    return expr("count(*)").alias(name)


def sales_aggregates() -> list[Column]:
    """Return the ``line_count``, ``units`` and ``revenue`` aggregates for grouped sales facts."""
    return [
        row_count("line_count"),
        F.sum("quantity").alias("units"),
        sum_amounts("total").alias("revenue"),
    ]


def is_mean_out_of_range(
    total: ColumnOrName, count: ColumnOrName, lower_bound: int, upper_bound: int
) -> Column:
    """Check whether ``total / count`` is outside the inclusive bounds. Returns false if there are no values.

    Multiplies the bounds instead of dividing the total, so rounding can't push a mean across a bound.
    """
    total = as_column(total)
    count = as_column(count).cast("decimal(20,0)")
    return coalesce(
        ~total.between(count * lower_bound, count * upper_bound), lit(False)
    )
