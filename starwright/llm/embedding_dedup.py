"""Near-duplicate detection for embeddings, using one HNSW (hierarchical navigable small world) graph per shard.

Identical vectors are indexed once. Distinct vectors are hash-partitioned into shards of bounded size, each shard's
graph is written once to the shared folder, and every vector is queried against every graph. Each task reads the
files for one pair of shards, so only shard ids are shuffled. It first measures recall against brute force and
widens the search beam until the target is met. It emits link counts and a spanning forest instead of pairs, so
dense clusters don't inflate the output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr

from starwright.llm.classes import add_class_stats
from starwright.llm.files import resolve_folder_uri, open_file, write_file
from starwright.llm.hnsw import BATCH_SIZE, MAX_DEGREE, HnswGraph, layer_sizes
from starwright.llm.inputs import quoted_col, deduplicate_by_id
from starwright.llm.runtime import map_groups, salt, store, workspace
from starwright.operators.graphs import connected_components, union_find_roots
from starwright.sources.folders import temporary_folder
from starwright.sources.scratch import get_shared_folder

SHARD_ROWS = 16_384
INITIAL_BEAM_WIDTH = 16
NUM_RECALL_PROBES = 256

# A query with this many links is in a dense cluster, where beam search may miss some of them.
_DENSE_CLUSTER_THRESHOLD = 8
# The graph uses single precision, so candidates within this tolerance of the threshold are kept for verification.
_ROUNDING_TOLERANCE = 1e-4


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    shard_rows: int = SHARD_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find near-duplicate vectors and return one row per vector: (vec_id, n_links, component_id, kept).

    Every link has a cosine similarity of at least ``threshold`` in double precision. ``n_links`` counts a vector's
    direct links to other vectors, including identical ones. Each connected component is labelled with its smallest
    id, which is the vector that is kept. ``recall`` is the calibration target for each search, and every pair is
    searched in both directions. Cost scales with vectors times shards, so use the largest shards a task can handle.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different lengths are never linked. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = quoted_col(vector_column).cast("array<double>").alias("vector")
    vectors_df = deduplicate_by_id(
        embeddings_df.select(
            quoted_col(id_column).cast("bigint").alias("vec_id"), vector
        ),
        "vec_id",
        "vector",
    )
    valid_df = vectors_df.where(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )

    spark = embeddings_df.sparkSession
    with workspace(spark) as stage, temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder:
        distinct_df = stage(
            valid_df.groupBy("vector").agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            )
        )
        with_length_df = distinct_df.withColumn("length", F.size("vector"))
        shard_counts_df = stage(
            with_length_df.groupBy("length").agg(
                ceil(count("*") / shard_rows).alias("shards")
            )
        )
        sharded_df = with_length_df.join(shard_counts_df, "length").withColumn(
            "shard", salt(col("shards"), "node")
        )
        uri = resolve_folder_uri(spark, folder)
        schema = "length int, shard bigint, shards bigint"
        graphs_df = stage(
            map_groups(sharded_df, ["length", "shard"], _store_graph, schema, uri=uri)
        )

        shard_pairs_df = graphs_df.selectExpr(
            "length", "shard AS low", "explode(sequence(shard, shards - 1)) AS high"
        )
        schema, search_params = "node bigint, links bigint, leader bigint", {
            "threshold": threshold,
            "recall": recall,
        }
        links_df = stage(
            map_groups(
                shard_pairs_df,
                shard_pairs_df.columns,
                _link_shards,
                schema,
                uri=uri,
                **search_params,
            )
        )

        components_df = connected_components(
            links_df.where("node != leader").selectExpr("node AS a", "leader AS b")
        )
        nodes_df = (
            distinct_df.join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(components_df, "node", "left")
            .withColumn("component", coalesce("component", "node"))
            .selectExpr(
                "vector", "copies - 1 + coalesce(links, 0) AS n_links", "component"
            )
        )
        duplicates_df = stage(
            valid_df.join(stage(nodes_df.where("n_links > 0")), "vector").drop("vector")
        )
        return store(
            vectors_df.join(
                add_class_stats(duplicates_df, "component", "vec_id"), "vec_id", "left"
            )
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(smallest_id, vec_id) AS component_id",
            )
            .withColumn("kept", expr("vec_id = component_id"))
        )


@dataclass(frozen=True)
class _Shard:
    """A shard loaded in a task. ``first`` is the task-local index of its first node."""

    first: int
    vectors: np.ndarray
    norms: np.ndarray
    graph: HnswGraph

    @classmethod
    def of(cls, rows: pa.Table, first: int) -> _Shard:
        vectors, norms = _get_vectors_and_norms(rows)
        neighbours = rows["neighbours"].combine_chunks()
        layers = [
            pc.list_slice(
                neighbours[:size], level * MAX_DEGREE, (level + 1) * MAX_DEGREE
            )
            .flatten()
            .to_numpy()
            for level, size in enumerate(layer_sizes(len(rows)))
        ]
        graph = HnswGraph(
            vectors / norms[:, None],
            [layer.reshape(-1, MAX_DEGREE) for layer in layers],
        )
        return cls(first, vectors, norms, graph)


def _get_vectors_and_norms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms. Rescaling each by a power of two preserves cosines and prevents overflow."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


def _store_graph(rows: pa.Table, uri: str) -> pa.Table:
    """Build a shard's graph and write its vectors in node order, each with its ``neighbours`` from the bottom layer up.

    The write is idempotent, so task retries are safe. Returns the shard's metadata row.
    """
    rows = rows.sort_by("node").take(np.random.default_rng(0).permutation(len(rows)))
    vectors, norms = _get_vectors_and_norms(rows)
    layers = HnswGraph.build(vectors / norms[:, None]).layers
    adjacency_lists = [
        np.concatenate([layer[node] for layer in layers if node < len(layer)])
        for node in range(len(rows))
    ]
    buffer = pa.BufferOutputStream()
    feather.write_feather(
        rows.select(["node", "copies", "vector"]).append_column(
            "neighbours", [adjacency_lists]
        ),
        buffer,
    )
    write_file(uri, f"{rows['length'][0]}-{rows['shard'][0]}", buffer.getvalue())
    return rows.select(["length", "shard", "shards"])[:1]


def _load_graph(uri: str, length: int, shard_id: int) -> pa.Table:
    with open_file(uri, f"{length}-{shard_id}") as file:
        return feather.read_table(file, use_threads=False)


def _link_shards(pair: pa.Table, uri: str, threshold: float, recall: float) -> pa.Table:
    """Find links between two shards, or within one. Return each linked node's link count and union-find root."""
    length, *shard_ids = (
        pair[column][0].as_py() for column in ("length", "low", "high")
    )
    low_table, *other_tables = (
        _load_graph(uri, length, shard_id) for shard_id in sorted(set(shard_ids))
    )
    low = _Shard.of(low_table, 0)
    high = _Shard.of(other_tables[0], len(low_table)) if other_tables else low
    rows = pa.concat_tables([low_table, *other_tables])

    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for src, dst in _find_links(low, high, threshold, recall):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = union_find_roots(roots, src, dst)
    return pa.table(
        {"node": nodes, "links": link_counts, "leader": nodes[roots]}
    ).filter(link_counts > 0)


def _find_links(
    low: _Shard, high: _Shard, threshold: float, recall: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each link found exactly once, in bounded batches. Nodes in dense clusters fall back to brute force."""
    directions = [(low, high)] if low is high else [(low, high), (high, low)]
    ann_pairs = np.hstack(
        [
            pairs
            for source, target in directions
            for pairs in _search_shard(source, target, threshold, recall)
        ]
    )
    is_dense = (
        np.bincount(ann_pairs[0], minlength=high.first + len(high.norms))
        >= _DENSE_CLUSTER_THRESHOLD
    )
    is_dense[ann_pairs[0, is_dense[ann_pairs[1]]]] = True
    yield tuple(
        np.unique(
            np.sort(ann_pairs[:, ~is_dense[ann_pairs].any(axis=0)], axis=0), axis=1
        )
    )

    for source, target in directions:
        dense_nodes = np.flatnonzero(
            is_dense[source.first : source.first + len(source.norms)]
        )
        for block in np.array_split(dense_nodes, len(dense_nodes) // 64 + 1):
            cosines = (
                source.vectors[block]
                @ target.vectors.T
                / np.outer(source.norms[block], target.norms)
            )
            rows, columns = np.nonzero(cosines >= threshold)
            src = source.first + block[rows]
            dst = target.first + columns
            dedup_mask = ~is_dense[dst] | (src < dst)
            yield src[dedup_mask], dst[dedup_mask]


def _search_shard(
    source: _Shard, target: _Shard, threshold: float, recall: float
) -> Iterator[np.ndarray]:
    """Query ``target``'s graph with ``source``'s vectors and yield the verified pairs as arrays of shape (2, n)."""
    beam_width = calibrate_beam_width(
        target.graph, source.graph.units, threshold, recall
    )
    for start in range(0, len(source.norms), BATCH_SIZE):
        rows, dst = _find_neighbors_at_threshold(
            target.graph,
            source.graph.units[start : start + BATCH_SIZE],
            beam_width,
            threshold,
        )
        src = start + rows
        cosines = np.einsum("ij,ij->i", source.vectors[src], target.vectors[dst]) / (
            source.norms[src] * target.norms[dst]
        )
        pairs = np.array([source.first + src, target.first + dst])
        yield pairs[:, (cosines >= threshold) & (pairs[0] != pairs[1])]


def _find_neighbors_at_threshold(
    graph: HnswGraph, queries: np.ndarray, beam_width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, node) matches that meet the threshold, capped at enough per query to detect a dense cluster.

    A beam at least as wide as the graph falls back to brute force, which also covers unreachable nodes.
    """
    if beam_width < len(graph.units):
        nodes, cosines = graph.search(queries, beam_width)
    else:
        cosines = queries @ graph.units.T
        nodes = np.broadcast_to(np.arange(len(graph.units)), cosines.shape)
    top_k = np.argsort(-cosines, axis=1)[:, : 2 * _DENSE_CLUSTER_THRESHOLD]
    rows, columns = np.nonzero(
        np.take_along_axis(cosines, top_k, 1) >= threshold - _ROUNDING_TOLERANCE
    )
    return rows, nodes[rows, top_k[rows, columns]]


def calibrate_beam_width(
    graph: HnswGraph, queries: np.ndarray, threshold: float, recall: float
) -> int:
    """Double the beam width until two probe sets reach ``recall`` relative to brute force, and return it.

    One set is a sample of the queries. Few of those may have any links, so the other is synthetic: graph nodes
    rotated in a random direction as far as the threshold allows.
    """
    rng = np.random.default_rng(0)
    query_sample, node_sample = (
        rng.permutation(unit_vectors)[:NUM_RECALL_PROBES]
        for unit_vectors in (queries, graph.units)
    )
    orthogonal = rng.standard_normal(node_sample.shape)
    orthogonal -= node_sample * (orthogonal * node_sample).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
    cosine = min(threshold + _ROUNDING_TOLERANCE, 1)
    rotated = cosine * node_sample + np.sqrt(1 - cosine**2) * orthogonal

    beam_width = INITIAL_BEAM_WIDTH
    for probes in (rotated.astype(np.float32), query_sample):
        expected = np.minimum(
            (probes @ graph.units.T >= threshold).sum(axis=1), _DENSE_CLUSTER_THRESHOLD
        )
        while beam_width < len(graph.units):
            found = np.bincount(
                _find_neighbors_at_threshold(graph, probes, beam_width, threshold)[0],
                minlength=len(probes),
            )
            if np.minimum(found, expected).sum() >= recall * expected.sum():
                break
            beam_width *= 2
    return beam_width
