"""Hilbert curve indexing over two columns. Rows with nearby indexes are close in both columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx

# The curve covers a grid with 2^BITS_PER_AXIS cells per axis.
BITS_PER_AXIS = 10

_BITS_PER_LOOKUP = 5


def cell_bounds(column: str) -> Column:
    """Return an aggregate of each cell's lower bound, using approximate quantiles to balance rows across cells."""
    quantiles = expr(
        f"CAST(split('{' '.join(str(cell / 2**BITS_PER_AXIS) for cell in range(2**BITS_PER_AXIS))}', ' ') AS array<double>)"
    )
    return percentile_approx(column, quantiles, 4 * 2**BITS_PER_AXIS)


def with_hilbert_index(
    df: DataFrame, bounds: Mapping[str, Sequence[int] | None], output_column: str
) -> DataFrame:
    """Add each row's Hilbert index over two integer columns. ``bounds`` maps each column to its ``cell_bounds``.

    Cells are assigned by rank, so gaps, skew and id magnitude don't matter. Nulls map to the lowest cell. The index
    is read from a lookup table, ``_BITS_PER_LOOKUP`` levels at a time, because computing it level by level would
    push the generated method past the JVM's 8,000-byte JIT compilation limit.
    """
    columns = [f"`{column}`" for column in df.columns]
    axes = dict(zip(("_x", "_y"), bounds.items(), strict=True))
    value_exprs = (
        f"coalesce(bigint({column}), {-(2**63)}L) AS {axis}_value"
        for axis, (column, _) in axes.items()
    )
    df = df.selectExpr("*", *value_exprs, "0 AS _x", "0 AS _y")
    for bit in reversed(range(BITS_PER_AXIS)):
        search_exprs = (
            _binary_search_step(axis, axis_bounds, bit)
            for axis, (_, axis_bounds) in axes.items()
        )
        df = df.selectExpr(*columns, "_x_value", "_y_value", *search_exprs)

    df, state_table = df.selectExpr("*", "0 AS _walk"), _constant_array(
        _hilbert_state_table(), "int"
    )
    for bit in reversed(range(0, BITS_PER_AXIS, _BITS_PER_LOOKUP)):
        x, y = (
            f"(shiftright({axis}, {bit}) & {2**_BITS_PER_LOOKUP - 1})" for axis in axes
        )
        lookup_expr = f"get({state_table}, shiftleft(_walk & 3, {2 * _BITS_PER_LOOKUP}) | shiftleft({x}, {_BITS_PER_LOOKUP}) | {y})"
        df = df.selectExpr(
            *columns,
            *axes,
            f"shiftleft(_walk & ~3, {2 * _BITS_PER_LOOKUP}) | {lookup_expr} AS _walk",
        )
    return df.selectExpr(*columns, f"shiftright(_walk, 2) AS {output_column}")


def _binary_search_step(axis: str, bounds: Sequence[int] | None, bit: int) -> str:
    pivots = _constant_array(
        (bounds or [0] * 2**BITS_PER_AXIS)[1 << bit :: 2 << bit], "bigint"
    )
    return f"{axis} | if({axis}_value >= get({pivots}, shiftright({axis}, {bit + 1})), {1 << bit}, 0) AS {axis}"


def _hilbert_state_table() -> Iterator[int]:
    """Yield one entry per orientation and cell: the local Hilbert index, with the next orientation in the low 2 bits."""
    for flipped, swapped, x, y in product(
        (0, 1), (0, 1), range(2**_BITS_PER_LOOKUP), range(2**_BITS_PER_LOOKUP)
    ):
        index = 0
        for bit in reversed(range(_BITS_PER_LOOKUP)):
            x_bit, y_bit = (
                (coord >> bit & 1) ^ flipped
                for coord in ((y, x) if swapped else (x, y))
            )
            index = 4 * index + ((3 * x_bit) ^ y_bit)
            # In the two lower quadrants, the curve is reflected across the diagonal or anti-diagonal.
            if not y_bit:
                flipped, swapped = flipped ^ x_bit, swapped ^ 1
        yield 4 * index + 2 * flipped + swapped


def _constant_array(values: Iterable[int], element_type: str) -> str:
    # Spark constant-folds the string into an array, so the analyzer sees one expression instead of thousands.
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS array<{element_type}>)"
