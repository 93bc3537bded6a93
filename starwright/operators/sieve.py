"""Pre-filter rows by id without shuffling them, so that only candidate matches need a join.

The ids are hashed into a fixed-size bitset (a single-hash Bloom filter), which is broadcast regardless of the
number of ids. There are no false negatives, and the false positive rate is about 1 in 67 per million ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from starwright.sources.scratch import materialize

# Bitset size in 64-bit words. Only non-zero words are broadcast.
WORDS = 2**20


def split_by_candidate_ids(
    df: DataFrame, *ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match an id and those that cannot. Equal values go to the same side.

    Each DataFrame in ``ids`` has a single column, named after a column of ``df``, and may contain duplicates.
    """
    joined_df, is_candidate = df, lit(False)
    for i, id_df in enumerate(ids):
        (column,), word_col, bits_col = id_df.columns, f"_word_{i}", f"_bits_{i}"
        hash_sql = (
            f"xxhash64(CAST({column} AS {df.schema[column].dataType.simpleString()}))"
        )
        word_index = expr(f"pmod(shiftright({hash_sql}, 6), {WORDS})")
        bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
        bitset = id_df.groupBy(word_index.alias(word_col)).agg(
            bit_or(bit_mask).alias(bits_col)
        )
        joined_df = joined_df.join(
            broadcast(bitset), word_index == col(word_col), "left"
        )
        is_candidate |= coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.where(is_candidate).select(*df.columns), joined_df.where(
        ~is_candidate
    ).select(*df.columns)


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Perform an exact semi-join on ``ids``, pre-filtered so that few non-matching rows are shuffled."""
    candidates, _ = split_by_candidate_ids(df, ids)
    return candidates.join(ids, ids.columns, "left_semi").select(*df.columns)


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Perform an exact anti-join on ``ids``, shuffling only the id column for most excluded rows."""
    (column,) = ids.columns
    unmatched_ids = materialize(df.select(column).join(ids, column, "left_anti"))
    candidates, _ = split_by_candidate_ids(df, unmatched_ids)
    return candidates.join(
        unmatched_ids.toDF("_absent"), expr(f"{column} <=> _absent"), "left_semi"
    )
