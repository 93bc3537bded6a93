"""Near-duplicate detection: DartMinHash LSH generates candidates, and exact similarity verifies them.

Documents whose signatures match in a band share a bucket. A bucket is never expanded into all of its pairs:

1. Each member is compared with the bucket's leader, the member with the smallest id. This clusters any number
   of duplicates with one comparison per member.
2. If a bucket's other members still span several equivalence classes, it is split into tiles of bounded size,
   and a task finds the edges between the classes in each tile. Members of the bucket's main (largest) class
   need not be compared with each other. Before an oversized bucket is tiled, members that provably can't match
   are pruned, such as pages that share only boilerplate.

The resulting classes are the same as if all pairs in every bucket had been compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starwright.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from starwright.llm.classes import add_class_stats
from starwright.llm.darts import compute_dart_signatures, build_shingle_sets
from starwright.llm.inputs import prepare_texts
from starwright.llm.runtime import (
    Batches,
    Materializer,
    filter_by_ids,
    map_batches,
    map_groups,
    salt,
    store,
    workspace,
)
from starwright.llm.salting import salted_join
from starwright.operators.graphs import connected_components
from starwright.operators.grouping import skew_safe_join

BLOCK_BYTES = 1 << 20

# Minimum bytes counted per text, which bounds a tile's document count as well as its size.
_MIN_LOAD = 2048
# A bucket's main class is split into up to this many times more blocks than its size requires.
_MAX_SPLIT_FACTOR = 8
_BATCH_BYTES = 1 << 17
_LINKS_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the false negative probability (no band matches) is 5 in 100,000 for a pair at the
    threshold, and 2 in ten billion for a pair with similarity 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per document: (doc_id, class_id, class_size, kept).

    Two texts match if the weighted Jaccard similarity of their full-text shingle counts meets the threshold.
    A class is a connected component of matches; its smallest id is the ``class_id`` and is marked ``kept``.
    Case and whitespace differences are ignored. A text shorter than a shingle only matches texts with the same
    words, so null, empty and blank texts form one class. Rows with a null id are dropped, rows that share an id
    are deduplicated, and other columns are ignored. Empty input produces empty output.
    """
    texts = prepare_texts(docs, id_column, text_column)
    with workspace(docs.sparkSession) as materialize:
        doc_buckets = materialize(
            map_batches(
                texts,
                _sign,
                "doc_id bigint, digest bigint, load bigint, buckets array<bigint>",
                by=similarity,
            )
        )
        entries = doc_buckets.select(
            "doc_id", "digest", "load", explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("members")
        )
        members = materialize(
            skew_safe_join(entries, buckets.where("members > 1"), "bucket")
        )
        candidates = materialize(
            filter_by_ids(texts, members.select("doc_id").distinct(), "left_semi")
        )

        non_leaders = members.where("doc_id != leader")
        pairs = (
            non_leaders.select("doc_id", "leader")
            .repartition("doc_id")
            .distinct()
            .join(candidates, "doc_id")
        )
        num_salts = ceil(F.max(expr("members * load")) / block_bytes)
        salt_counts = (
            members.where("doc_id = leader")
            .groupBy("leader")
            .agg(least(num_salts, F.max("members") - 1))
        )
        pairs = salted_join(
            pairs, candidates.toDF("leader", "leader_text"), salt_counts, ["doc_id"]
        )
        edges = map_batches(pairs, _verify_pairs, _LINKS_SCHEMA, by=similarity)
        classes = materialize(connected_components(edges).toDF("doc_id", "class"))

        distinct_members = materialize(
            _join_classes(
                _deduplicate_by_text(non_leaders.where("members > 2")), classes
            )
        )
        multi_class_buckets = materialize(_find_multi_class_buckets(distinct_members))
        unresolved_members = distinct_members.join(
            multi_class_buckets.where(col("total") <= block_bytes), "bucket"
        )
        oversized_buckets = multi_class_buckets.where(col("total") > block_bytes)
        if not oversized_buckets.isEmpty():
            oversized_bucket_members = distinct_members.join(
                oversized_buckets, "bucket", "left_semi"
            )
            viable_members = materialize(
                _prune_low_overlap_members(
                    oversized_bucket_members, candidates, similarity, materialize
                )
            )
            unresolved_members = unresolved_members.unionByName(
                skew_safe_join(
                    viable_members, _find_multi_class_buckets(viable_members), "bucket"
                )
            )
        tiles = _replicate_to_tiles(
            unresolved_members.join(candidates, "doc_id"), block_bytes
        )
        class_edges = materialize(
            map_groups(
                tiles,
                ["bucket", "low", "high"],
                _link_classes,
                _LINKS_SCHEMA,
                by=similarity,
            )
        )

        doc_classes = _join_classes(candidates.select("doc_id"), classes)
        if not class_edges.isEmpty():
            merged_classes = connected_components(class_edges).toDF("class", "merged")
            doc_classes = doc_classes.join(merged_classes, "class", "left").selectExpr(
                "doc_id", "coalesce(merged, class) AS class"
            )
        return store(
            doc_buckets.join(
                add_class_stats(materialize(doc_classes), "class", "doc_id"),
                "doc_id",
                "left",
            )
            .selectExpr(
                "doc_id",
                "coalesce(smallest_id, doc_id) AS class_id",
                "coalesce(class_size, 1) AS class_size",
            )
            .withColumn("kept", expr("doc_id = class_id"))
        )


def _join_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes, "doc_id", "left").withColumn(
        "class", coalesce("class", "doc_id")
    )


def _deduplicate_by_text(members: DataFrame) -> DataFrame:
    """Keep one member per bucket and distinct text. Exact duplicates already share a class via the digest bucket."""
    return members.groupBy("bucket", "digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("load").alias("load")
    )


def _find_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span several classes, with their largest (``main``) class, its load and their ``total`` load."""
    class_loads = members.groupBy("bucket", "class").agg(F.sum("load").alias("load"))
    main_class = F.max(struct("load", "class")).alias("main")
    return (
        class_loads.groupBy("bucket")
        .agg(main_class, F.sum("load").alias("total"))
        .where("total > main.load")
    )


def _prune_low_overlap_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Drop members whose shingle overlap with all other classes combined is below the threshold."""
    documents = (
        members.groupBy("doc_id")
        .agg(F.min("class").alias("class"))
        .join(texts, "doc_id")
    )
    schema = "doc_id bigint, class bigint, shingle bigint, share double"
    shingles = materialize(
        map_batches(documents, _list_shingles, schema, by=similarity)
    )
    cross_class_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("class") < F.max("class")).alias("common"))
        .where("common")
    )
    overlap_ratios = (
        skew_safe_join(shingles, cross_class_shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
    )
    return members.join(
        overlap_ratios.where(col("share") > similarity.threshold - 1e-6),
        "doc_id",
        "left_semi",
    )


def _replicate_to_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each member to its tiles (bucket, low, high), where a tile is a pair of blocks in the bucket.

    Main-class blocks are numbered last and aren't paired with each other. They are smaller when the other
    classes are small and therefore cheap to replicate to each block. A bucket that fits in one block is one tile.
    """
    other_load = col("total") - col("main.load")
    num_other_blocks = ceil(other_load / block_bytes)
    main_block_bytes = least(
        greatest(other_load, lit(block_bytes / _MAX_SPLIT_FACTOR)), lit(block_bytes)
    )
    num_main_blocks = when(
        col("total") > block_bytes, ceil(col("main.load") / main_block_bytes)
    ).otherwise(0)
    in_main_block = (col("class") == col("main.class")) & (num_main_blocks > 0)
    block = when(
        in_main_block, num_other_blocks + salt(num_main_blocks, "doc_id")
    ).otherwise(salt(num_other_blocks, "doc_id"))
    paired_blocks = sequence(
        lit(0), num_other_blocks + when(in_main_block, 0).otherwise(num_main_blocks) - 1
    )
    replicated = members.select(
        "bucket",
        "class",
        "text",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    return replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _sign(batches: Batches, by: SimilarityConfig) -> Batches:
    """Compute each text's buckets: one per LSH band, plus one for the digest of all its shingles."""
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = build_shingle_sets(batch["text"], by.shingle_words)
        signatures = compute_dart_signatures(sets, by.bands * by.band_size)
        digests = sets.sums(
            splitmix64_mix(
                sets.elements + sets.weights.view(np.uint64) * GOLDEN_RATIO_64
            )
        )
        buckets = np.column_stack(
            [signatures.reshape(len(sets), by.bands, -1).sum(axis=2), digests]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": digests.view(np.int64),
                "load": np.maximum(
                    np.diff(get_bytes_and_offsets(batch["text"])[1]), _MIN_LOAD
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(0, buckets.size + 1, by.bands + 1), buckets.ravel()
                ),
            }
        )


def _meets_jaccard_threshold(
    overlap: np.ndarray,
    total: np.ndarray,
    other_total: np.ndarray,
    by: SimilarityConfig,
) -> np.ndarray:
    return overlap / (total + other_total - overlap) >= by.threshold


def _verify_pairs(batches: Batches, by: SimilarityConfig) -> Batches:
    for batch in split_batches_by_bytes(
        split_batches_by_bytes(batches, "leader_text", 2 * _BATCH_BYTES),
        "text",
        2 * _BATCH_BYTES,
    ):
        member_sets, leader_sets = (
            build_shingle_sets(batch[name], by.shingle_words)
            for name in ("text", "leader_text")
        )
        overlaps = np.zeros(len(batch), np.int64)
        for row in range(len(batch)):
            (member_shingles, member_weights), (leader_shingles, leader_weights) = (
                member_sets[row],
                leader_sets[row],
            )
            positions = np.searchsorted(leader_shingles[:-1], member_shingles)
            overlaps[row] = np.minimum(member_weights, leader_weights[positions]) @ (
                leader_shingles[positions] == member_shingles
            )
        matches = batch.select(["doc_id", "leader"]).filter(
            _meets_jaccard_threshold(
                overlaps, member_sets.totals, leader_sets.totals, by
            )
        )
        yield matches.rename_columns(["a", "b"])


def _list_shingles(batches: Batches, by: SimilarityConfig) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = build_shingle_sets(batch["text"], by.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(sets.owners),
                "class": batch["class"].take(sets.owners),
                "shingle": sets.elements.view(np.int64),
                "share": sets.weights / sets.totals[sets.owners],
            }
        )


def _link_classes(tile: pa.Table, by: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest over the tile's classes, with the same connectivity as all similar pairs."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), by.shingle_words)
    classes = tile["class"].to_numpy().copy()
    _, first_indices, shingle_ids = np.unique(
        sets.elements, return_index=True, return_inverse=True
    )
    is_cross_class = np.zeros(len(first_indices), bool)
    is_cross_class[
        shingle_ids[
            classes[sets.owners] != classes[sets.owners[first_indices]][shingle_ids]
        ]
    ] = True
    max_overlaps = sets.sums(sets.weights * is_cross_class[shingle_ids])

    edges = []
    doc_weights = np.zeros(len(first_indices), np.int64)
    candidates = np.flatnonzero(max_overlaps / sets.totals >= by.threshold)
    for position, doc in enumerate(candidates):
        others = candidates[position + 1 :]
        may_match = _meets_jaccard_threshold(
            np.minimum(max_overlaps[doc], max_overlaps[others]),
            sets.totals[doc],
            sets.totals[others],
            by,
        )
        others = others[may_match & (classes[others] != classes[doc])]
        if not len(others):
            continue
        doc_slice = slice(*sets.offsets[doc : doc + 2])
        other_sizes = np.diff(sets.offsets)[others]
        other_indices = concat_ranges(sets.offsets[others], other_sizes)
        doc_weights[shingle_ids[doc_slice]] = sets.weights[doc_slice]
        intersection_weights = np.minimum(
            doc_weights[shingle_ids[other_indices]], sets.weights[other_indices]
        )
        overlaps = np.add.reduceat(
            intersection_weights, lengths_to_offsets(other_sizes)[:-1]
        )
        doc_weights[shingle_ids[doc_slice]] = 0
        matched_classes = np.unique(
            classes[
                others[
                    _meets_jaccard_threshold(
                        overlaps, sets.totals[doc], sets.totals[others], by
                    )
                ]
            ]
        )
        edges += [(classes[doc], other_class) for other_class in matched_classes]
        classes[np.isin(classes, matched_classes)] = classes[doc]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
