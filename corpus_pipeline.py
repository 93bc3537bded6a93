"""Corpus pipeline from raw documents to packed training tokens: quality filter, three dedup stages, packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except
the last preserves its input columns, whatever their names. Null text is treated as empty, and empty input
produces empty output. From exact deduplication onward, rows with a null ``doc_id`` are dropped and rows are
deduplicated by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    left,
    length,
    lit,
    size,
    struct,
    when,
)

from starwright.llm.exact_dedup import DigestIndex
from starwright.llm.inputs import deduplicate_by_id, read_table
from starwright.llm.near_dedup import find_near_duplicates
from starwright.llm.packing import tokenize_and_split, pack
from starwright.llm.quality import filter_by_quality
from starwright.llm.queries import BYTE_TOKENIZER, PACKING_END_ID, build_quality_model
from starwright.llm.runtime import filter_by_ids, store
from starwright.llm.suffix_dedup import (
    concat_remaining_text,
    remove_duplicate_substrings,
)
from starwright.llm.tokenizing import get_tokenizer_path
from starwright.sources.scratch import passes, make_scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labeled documents in ``sf_dir``."""
    return filter_by_quality(docs, build_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace, keeping the smallest id."""
    return _kept(docs, DigestIndex(spark, make_scratch_folder(spark)).deduplicate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return _kept(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Documents with nothing to remove are unchanged.
    """
    deduped_df = remove_duplicate_substrings(docs).select(
        "doc_id",
        (size("spans") > 0).alias("changed"),
        concat_remaining_text("pieces").alias("remaining"),
    )
    # The operator already returns the text, so reduce the original to '' or null to preserve nulls through the join.
    metadata_df = deduplicate_by_id(docs, "doc_id", "text").withColumn(
        "text", left("text", lit(0))
    )
    joined_df = deduped_df.join(
        metadata_df.select("doc_id", struct("*").alias("row")), "doc_id"
    )
    updated_columns = {
        "text": concat("row.text", "remaining"),
        "n_chars": when(col("changed"), length("remaining")).otherwise(
            col("row.n_chars")
        ),
    }
    columns = (
        updated_columns.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return joined_df.where("NOT changed OR remaining != ''").select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token ids, into 2048-token sequences."""
    chunks_df = tokenize_and_split(
        docs, get_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID
    )
    return pack(chunks_df).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with passes() as materialize_stage:
        for _, stage_fn in intermediate_stages:
            docs = materialize_stage(stage_fn(spark, docs, sf_dir))
        return store(final_stage_fn(spark, docs, sf_dir))


def _kept(docs: DataFrame, dedup_results_df: DataFrame) -> DataFrame:
    unique_docs_df = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    return filter_by_ids(
        unique_docs_df, dedup_results_df.where("NOT kept").select("doc_id"), "left_anti"
    ).select("row.*")
