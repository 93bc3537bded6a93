"""Queries that run each operator on a full table in a source folder, replacing large outputs with checksums.

Tokenizer files are loaded from TOKENIZER_DIR. Output files and indexes are written to scratch folders; call
the operators directly to persist them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
)

from starwright.llm import sentence_pieces, word_bpe
from starwright.llm.clustering import cluster_embeddings
from starwright.llm.embedding_dedup import find_embedding_duplicates
from starwright.llm.exact_dedup import DigestIndex
from starwright.llm.inputs import read_table
from starwright.llm.merkle import MerkleManifest, proof_digest
from starwright.llm.near_dedup import find_near_duplicates
from starwright.llm.packing import tokenize_and_split, pack
from starwright.llm.quality import score_quality, train_quality_model
from starwright.llm.rule_ensemble import RuleEnsemble
from starwright.llm.suffix_dedup import (
    concat_remaining_bytes,
    remove_duplicate_substrings,
)
from starwright.llm.token_shards import TokenShards
from starwright.llm.tokenizing import get_tokenizer_path
from starwright.llm.url_filter import apply_url_rules
from starwright.llm.warc import WarcArchive
from starwright.operators.frames import literal_table
from starwright.sources.scratch import make_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARD_END_ID = 2
PACKING_END_ID = 1

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Equivalent DuckDB SQL for three of the queries.
EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""
URL_VERDICTS_SQL = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), records AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""


def wavelet_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents' token ids as wavelet-matrix shards, then read them back and summarize each document."""
    docs = read_table(spark, source_dir, "documents")
    shards = TokenShards.write(
        docs,
        make_scratch_folder(spark),
        get_tokenizer_path(BYTE_TOKENIZER),
        SHARD_END_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def word_table_bpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """BPE-encode the documents using a table of distinct words, decode them, and hash the ids and decoded text."""
    return word_bpe.round_trip(
        read_table(spark, source_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find exact duplicates using a new digest index, and map each document to the copy that is retained."""
    dedup_results = DigestIndex(spark, make_scratch_folder(spark)).deduplicate(
        read_table(spark, source_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, source_dir, "pages"), rules)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have a similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings, and report how much was removed from each document."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, source_dir, "documents")
    ).withColumn("kept", concat_remaining_bytes("pieces"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences, and return the position of each chunk."""
    chunks = tokenize_and_split(
        read_table(spark, source_dir, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER),
        PACKING_END_ID,
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.9, and keep one per connected component."""
    return find_embedding_duplicates(read_table(spark, source_dir, "embeddings"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels outside the holdout set."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(docs, build_quality_model(spark, source_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages as WARC bundles, then read them back and return each record's metadata."""
    archive = WarcArchive.write(
        read_table(spark, source_dir, "pages"), make_scratch_folder(spark)
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def verified_documents(docs: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Write a Merkle manifest for ``docs``, and verify that each document is unchanged in ``current_docs``."""
    verification_df = MerkleManifest.write(
        docs, make_scratch_folder(docs.sparkSession)
    ).verify(current_docs)
    proof_hash = proof_digest("proof").alias("proof_sha256")
    return verification_df.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def sentence_piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the documents with the SentencePiece model, decode them, and hash the ids and decoded text."""
    return sentence_pieces.round_trip(
        read_table(spark, source_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign embeddings to 40 clusters in five iterations, and attach each cluster's inertia and centroid hash."""
    result = cluster_embeddings(
        read_table(spark, source_dir, "embeddings"), clusters=40, rounds=5, seed=2
    )
    clusters = result.clusters.select(
        "cluster",
        "cluster_inertia",
        lit(result.inertia).cast("bigint").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return result.assignments.join(broadcast(clusters), "cluster").select(
        *result.assignments.columns, *clusters.columns[1:]
    )


def is_held_out() -> Column:
    """Return a predicate that is true when ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_quality_model(spark: SparkSession, source_dir: str) -> RuleEnsemble:
    """Train a quality model on a source folder's labels, excluding the holdout set."""
    labels = read_table(spark, source_dir, "labels").where(~is_held_out())
    return train_quality_model(read_table(spark, source_dir, "documents"), labels)
