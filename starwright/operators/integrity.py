"""Referential integrity checks: filter, flag, list and count rows by whether their parent row exists.

Parent tables have no broadcast hint because dimensions grow. Spark broadcasts those it measures as small,
and otherwise shuffles them and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from starwright.functions.columns import any_of
from starwright.model.specs import ForeignKey
from starwright.operators.frames import TableProvider, union_all
from starwright.operators.sieve import split_by_candidate_ids


def filter_valid_foreign_keys(
    rows: DataFrame, parents: TableProvider, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the rows whose foreign keys all exist in their parent tables. Rows with a null key are dropped."""
    for key in keys:
        rows = rows.join(_parent_keys(parents, key), key.column, "left_semi")
    return rows


def find_orphan_keys(
    rows: DataFrame, parents: TableProvider, key: ForeignKey
) -> DataFrame:
    """Return the distinct foreign key values that are missing from the parent table."""
    # Avoid an anti-join: Spark would push it below the aggregation and shuffle one value per row.
    return (
        flag_orphan_keys(rows.select(key.column).distinct(), parents, [key])
        .where(orphan_flag_name(key))
        .select(key.column)
    )


def filter_valid_foreign_key_pruned(
    rows: DataFrame, parents: TableProvider, key: ForeignKey
) -> DataFrame:
    """Like ``filter_valid_foreign_keys``, for a large parent and rows that are cheap to re-read, such as a scan.

    The distinct key values are looked up first, and only the rows that may be orphans are joined.
    """
    candidates, valid_df = split_by_candidate_ids(
        rows.where(isnotnull(key.column)), find_orphan_keys(rows, parents, key)
    )
    return valid_df.unionByName(filter_valid_foreign_keys(candidates, parents, [key]))


def find_orphan_candidates(
    rows: DataFrame, parents: TableProvider, key: ForeignKey
) -> DataFrame:
    """Return all rows with a null or orphan key, plus a few false positives. The input is read twice."""
    orphan_keys = find_orphan_keys(rows, parents, key)
    null_key = rows.sparkSession.range(1, numPartitions=1).select(lit(None))
    return split_by_candidate_ids(rows, orphan_keys.union(null_key))[0]


def find_orphan_rows(
    rows: DataFrame, parents: TableProvider, key: ForeignKey
) -> DataFrame:
    """Return the rows with an orphan key, adding ``column_name``, ``key_value`` and ``parent_table``."""
    orphans = rows.where(isnotnull(key.column)).join(
        _parent_keys(parents, key), key.column, "left_anti"
    )
    return orphans.selectExpr(
        "*",
        f"'{key.column}' AS column_name",
        f"{key.column} AS key_value",
        f"'{key.parent}' AS parent_table",
    )


def orphan_flag_name(key: ForeignKey) -> str:
    """Return the name of the flag column that ``flag_orphan_keys`` adds for a foreign key."""
    return f"_broken_{key.column}"


def flag_orphan_keys(
    rows: DataFrame, parents: TableProvider, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add a flag per foreign key that is true where the parent row is missing. Null keys are not orphans."""
    for key in keys:
        parent_keys = _parent_keys(parents, key).withColumn(
            orphan_flag_name(key), lit(False)
        )
        is_orphan = coalesce(orphan_flag_name(key), isnotnull(key.column))
        rows = rows.join(parent_keys, key.column, "left").withColumn(
            orphan_flag_name(key), is_orphan
        )
    return rows


def flag_orphans(
    rows: DataFrame, name: str, parents: TableProvider, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add a boolean column ``name`` that is true for rows with at least one orphan key."""
    flag_columns = [orphan_flag_name(key) for key in keys]
    return (
        flag_orphan_keys(rows, parents, keys)
        .withColumn(name, any_of(map(col, flag_columns)))
        .drop(*flag_columns)
    )


def count_foreign_key_violations(
    tables: TableProvider, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the ``row_count``, ``null_keys`` and ``unknown_keys`` row counts for each foreign key.

    Rows are pre-aggregated by key value, so only one column is read and only its distinct values are looked up.
    """

    def summarize_key(key: ForeignKey) -> DataFrame:
        labels = (
            f"'{key.table}' AS table_name",
            f"'{key.column}' AS column_name",
            f"'{key.parent}' AS parent_table",
        )
        return count_violations_for_key(tables[key.table], tables, key).selectExpr(
            *labels, "*"
        )

    return union_all(map(summarize_key, keys))


def count_violations_for_key(
    rows: DataFrame, parents: TableProvider, key: ForeignKey, *group_by: str
) -> DataFrame:
    """Compute the ``count_foreign_key_violations`` counts for one key, optionally grouped by ``group_by``."""
    key_counts = flag_orphan_keys(
        rows.groupBy(*group_by, key.column).count(), parents, [key]
    )
    return key_counts.groupBy(*group_by).agg(
        expr("coalesce(sum(count), 0) AS row_count"),
        expr(
            f"coalesce(sum(count) FILTER (WHERE {key.column} IS NULL), 0) AS null_keys"
        ),
        expr(
            f"coalesce(sum(count) FILTER (WHERE {orphan_flag_name(key)}), 0) AS unknown_keys"
        ),
    )


def add_missing_members(
    dimension: DataFrame, candidates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Append the candidates that are not yet in the dimension."""
    return union_all(
        [dimension, find_missing_members(dimension, candidates, join_keys)]
    )


def find_missing_members(
    dimension: DataFrame, candidates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the candidates with no match in the dimension, using null-safe equality on ``join_keys``."""
    existing_keys = dimension.selectExpr(
        *(f"{column} AS _held_{column}" for column in join_keys)
    )
    return candidates.join(
        existing_keys,
        [expr(f"{column} <=> _held_{column}") for column in join_keys],
        "left_anti",
    )


def _parent_keys(parents: TableProvider, key: ForeignKey) -> DataFrame:
    return parents[key.parent].selectExpr(f"{key.parent_column} AS {key.column}")
