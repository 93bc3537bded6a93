"""Repair invalid values and impute missing ones. All operations are projections and need no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, isnull, lit, nullif, when

from starwright.model.rules import RepairRule


def apply_repairs(df: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Apply the rules in order, preserving column types. A null condition leaves the value unchanged."""
    dtypes = dict(df.dtypes)
    for rule in rules:
        replacement = f"CAST({rule.value} AS {dtypes[rule.column]})"
        df = df.withColumn(
            rule.column, expr(f"if({rule.when}, {replacement}, {rule.column})")
        )
    return df


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with their column's default, and count each row's replacements in ``filled_count``."""
    null_count = sum((isnull(column).cast("int") for column in defaults), lit(0))
    filled_columns = {
        column: coalesce(column, lit(default)) for column, default in defaults.items()
    }
    return df.withColumn("filled_count", null_count).withColumns(filled_columns)


def impute_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Apply ``fill_missing`` reversibly. ``stand_ins`` lists each row's imputed columns, or is null if none."""
    imputed_names = concat_ws(
        ",", *(when(isnull(column), column) for column in defaults)
    )
    annotated_df = restore_imputed_nulls(df, defaults).withColumn(
        "stand_ins", nullif(imputed_names, lit(""))
    )
    return fill_missing(annotated_df, defaults).drop("filled_count")


def restore_imputed_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reset the values filled by ``impute_defaults`` to null. Source values that equal the default are kept."""
    if "stand_ins" not in df.columns:
        return df
    restored = {
        column: expr(f"if(find_in_set('{column}', stand_ins) > 0, NULL, {column})")
        for column in columns
    }
    return df.withColumns(restored)
