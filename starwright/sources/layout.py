"""Cluster tables for data skipping, using Parquet statistics and Bloom filters in place of indexes.

Each file in a partition covers a contiguous segment of a Hilbert curve over the two lookup columns, and therefore
a narrow range of both: a lookup on either column alone reads about sqrt(n) of n files. Rows are sorted within
each file, and each row group has a Bloom filter per lookup column, which skips row groups whose min/max range
covers an id they don't contain.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, struct

from starwright.model.specs import TableSpec
from starwright.operators.curves import cell_bounds, with_hilbert_index

# Session config for the target rows per clustered file. One task sorts them, at about 200 bytes per shipment row.
FILE_ROWS_OPTION = "spark.starwright.clusteredFileRows"
ROWS_PER_FILE = 2_000_000
ROWS_PER_ROW_GROUP = 125_000
# Approximate sample size for estimating Hilbert cell bounds and Bloom filter sizes, which then apply to all rows.
BOUNDS_SAMPLE_ROWS = 500_000

_HILBERT_INDEX = "_curve"


def cluster_for_write(
    spec: TableSpec, df: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Range-partition and sort a table's rows for lookups, and return them with the Parquet write options."""
    spark = df.sparkSession
    lookup_cols = spec.lookup_by
    stats_exprs = (
        struct(approx_count_distinct(column), cell_bounds(column))
        for column in lookup_cols
    )
    row_count = df.count()
    sample_df = df.select(*lookup_cols).sample(
        BOUNDS_SAMPLE_ROWS / max(row_count, BOUNDS_SAMPLE_ROWS), seed=0
    )
    column_stats = sample_df.agg(*stats_exprs).first() if lookup_cols else ()

    options = {"parquet.block.row.count.limit": str(ROWS_PER_ROW_GROUP)}
    for column, (distinct_count, _) in zip(lookup_cols, column_stats):
        # Parquet omits the Bloom filter for dictionary-encoded columns, and a dictionary is far larger to read.
        options[f"parquet.enable.dictionary#{column}"] = "false"
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = str(
            min(distinct_count + 1, ROWS_PER_ROW_GROUP)
        )

    range_cols = spec.cluster_by
    if len(lookup_cols) == 2:
        bounds_by_column = {
            column: bounds for column, (_, bounds) in zip(lookup_cols, column_stats)
        }
        df = with_hilbert_index(df, bounds_by_column, _HILBERT_INDEX)
        range_cols = [_HILBERT_INDEX]
    num_files = ceil(
        row_count / int(spark.conf.get(FILE_ROWS_OPTION, str(ROWS_PER_FILE)))
    )
    num_partitions = max(
        num_files,
        min(
            ceil(row_count / ROWS_PER_ROW_GROUP), spark.sparkContext.defaultParallelism
        ),
        1,
    )
    # Use the table key as the final tiebreaker so that a skewed value can be split across several files.
    partitioned_df = df.repartitionByRange(
        num_partitions, *spec.partition_by, *range_cols, *spec.key
    ).drop(_HILBERT_INDEX)
    return (
        partitioned_df.sortWithinPartitions(*spec.partition_by, *spec.cluster_by),
        options,
    )
