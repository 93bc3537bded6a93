"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein, struct

# Long strings are processed one segment at a time, with the rest of the string reduced to a hash.
SEGMENT_LENGTH = 512


def one_edit_pairs(
    df: DataFrame,
    id_column: str,
    text_column: str,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Return all pairs of rows whose strings differ by one inserted, deleted or substituted code point.

    Ids and strings must both be unique. The result has the two rows as structs ``a`` and ``b``, with the
    string that sorts first in ``a``.

    Each string is hashed once per position with that character deleted. Two strings differ by a substitution
    if their hashes match at the same position, and by an insertion if one matches the hash of the other full
    string. Only hashes are shuffled for this join; the strings are then joined back to verify the candidates.
    """
    signatures = _compute_signatures(
        df.selectExpr(f"{id_column} AS id", f"{text_column} AS text"), segment_length
    )
    is_one_edit = (
        "other.position = 0 OR (one.position = other.position AND one.id < other.id)"
    )
    # Force a sort-merge join: Spark's size estimate ignores the many signatures per string and could broadcast them.
    candidates = (
        signatures.alias("one")
        .join(signatures.alias("other").hint("merge"), "signature")
        .where(f"one.id != other.id AND ({is_one_edit})")
        .selectExpr(
            "least(one.id, other.id) AS low_id", "greatest(one.id, other.id) AS high_id"
        )
        .distinct()
    )
    records = df.select(id_column, struct("*"))
    is_ordered = f"low.{text_column} < high.{text_column}"
    return (
        candidates.join(records.toDF("low_id", "low"), "low_id")
        .join(records.toDF("high_id", "high"), "high_id")
        .where(levenshtein(f"low.{text_column}", f"high.{text_column}", 1) == 1)
        .selectExpr(
            f"if({is_ordered}, low, high) AS a", f"if({is_ordered}, high, low) AS b"
        )
    )


def _compute_signatures(df: DataFrame, segment_length: int) -> DataFrame:
    """Return (id, position, signature) rows. Position 0 represents the full string as the shorter of a pair.

    Segment boundaries are based on the length of the pair's longer string, so that they align in both.
    """
    return (
        df.selectExpr(
            "*",
            "length(text) AS size",
            "explode(array(length(text), length(text) + 1)) AS longer",
        )
        .where("longer > 0")
        .selectExpr("*", f"explode(sequence(0, longer - 1, {segment_length})) AS head")
        .selectExpr("*", f"greatest(longer - head - {segment_length}, 0) AS tail")
        .selectExpr(
            "id",
            "longer > size AS whole",
            "xxhash64(longer, head, left(text, head), right(text, tail)) AS surroundings",
            "substring(text, head + 1, size - head - tail) AS middle",
        )
        .selectExpr(
            "*", "explode(if(whole, array(0), sequence(1, length(middle)))) AS position"
        )
        .selectExpr(
            "id",
            "position",
            "xxhash64(surroundings, if(whole, middle, overlay(middle, '', position, 1))) AS signature",
        )
    )
