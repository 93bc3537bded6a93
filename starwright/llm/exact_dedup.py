"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, unhex

from starwright.llm.inputs import prepare_texts
from starwright.llm.runtime import salt, get_shuffle_partitions, store, workspace
from starwright.sources.folders import resolve_hadoop_path, list_visible_entries

_BUCKET_LAYOUT_PREFIX = "buckets_"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to a single space."""
    # The pattern skips single spaces, which are the most common run and need no replacement.
    return unhex(sha2(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "), 256))


class DigestIndex:
    """Persistent index mapping the digest of every text seen so far to the id of the document kept for it.

    The index is a Parquet table in ``folder``, bucketed and sorted by digest, so batches can be sort-merge
    joined without shuffling the index. ``buckets`` applies only when the index is created, and defaults to the
    session's shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        existing_buckets = [
            int(name.removeprefix(_BUCKET_LAYOUT_PREFIX))
            for name in list_visible_entries(spark, folder)
            if name.startswith(_BUCKET_LAYOUT_PREFIX)
        ]
        self.buckets = (
            existing_buckets[0]
            if existing_buckets
            else buckets or get_shuffle_partitions(spark)
        )
        file_system, path = resolve_hadoop_path(
            spark, f"{folder}/{_BUCKET_LAYOUT_PREFIX}{self.buckets}"
        )
        file_system.mkdirs(path)
        self._spark = spark
        self._location = file_system.makeQualified(path).toString()

    def deduplicate(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deduplicate a batch, append its new digests, and return (doc_id, keep_id, group_size, kept, digest) per document.

        Texts are compared after collapsing ASCII whitespace. Null is treated as empty, and long texts are never
        truncated. An already indexed text keeps its existing ``keep_id`` and a new text gets its smallest id, so
        the operation is idempotent: rerunning a batch returns the same rows and appends nothing.
        ``group_size`` counts the matching texts in this batch. Rows with a null id are dropped, rows are
        deduplicated by id, and other columns are ignored. An empty batch returns no rows.
        """
        texts_df = prepare_texts(docs_df, id_column, text_column)
        with workspace(self._spark) as stage, self.registered() as table:
            digests_df = stage(
                texts_df.select("doc_id", text_digest(col("text")).alias("digest"))
            )
            # Salt to avoid skew on heavily duplicated texts: only one partial aggregate per salt reaches the digest's bucket.
            salted_df = digests_df.withColumn(
                "salt", salt(get_shuffle_partitions(self._spark), "doc_id")
            )
            partial_agg_df = stage(
                salted_df.groupBy("digest", "salt").agg(
                    F.min("doc_id").alias("first_id"), count("*").alias("copies")
                )
            ).repartition(self.buckets, "digest")

            min_ids_df = partial_agg_df.groupBy("digest").agg(
                F.min("first_id").alias("keep_id")
            )
            self.unseen(min_ids_df, table).write.insertInto(table)

            groups_df = partial_agg_df.join(
                self._spark.table(table).hint("merge"), "digest"
            ).withColumn(
                "group_size", F.sum("copies").over(Window.partitionBy("digest"))
            )
            result_df = salted_df.join(groups_df, ["digest", "salt"])
            return store(
                result_df.selectExpr(
                    "doc_id",
                    "keep_id",
                    "group_size",
                    "doc_id = keep_id AS kept",
                    "digest",
                )
            )

    def unseen(self, df: DataFrame, table: str) -> DataFrame:
        """Return the rows whose ``digest`` is not in the registered index, using a sort-merge anti-join."""
        return df.join(self._spark.table(table).hint("merge"), "digest", "left_anti")

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name. Spark only uses bucketing for catalog tables."""
        table = f"digest_index_{uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(
                f"DROP TABLE {table}"
            )  # The table is external, so its data files are not deleted.
