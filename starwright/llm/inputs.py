"""Shared input normalization, so that all operators handle null, duplicate and malformed values consistently.

Every result identifies rows by id. Rows with a null id are dropped, and rows that share an id are deduplicated,
keeping the one with the greatest content value. Null text is treated as empty, and invalid UTF-8 bytes become
replacement characters. Operators select only the columns they are configured to use, so other input columns
can't collide with their internal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quoted_col(column: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop null ids and keep one row per id. Full rows are shuffled only if a scan of the ids finds duplicates."""
    df = df.where(quoted_col(id_column).isNotNull())
    if (
        df.groupBy(quoted_col(id_column).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return df
    max_content_row = max_by(struct("*"), struct(quoted_col(content_column)))
    return (
        df.groupBy(quoted_col(id_column).alias("id"))
        .agg(max_content_row.alias("row"))
        .select("row.*")
    )


def text_or_empty(text_column: str) -> Column:
    return coalesce(make_valid_utf8(quoted_col(text_column).cast("string")), lit(""))


def prepare_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the documents as (doc_id, text), with unique ids and no nulls."""
    texts = docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return deduplicate_by_id(texts, "doc_id", "text")
