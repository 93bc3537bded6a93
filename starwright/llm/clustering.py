"""K-means clustering of embeddings (Lloyd's algorithm) in integer arithmetic, so results don't depend on partitioning.

Vectors are quantized, Hadamard-transformed and materialized once. In each iteration, tasks find the nearest
centroids with a progressive search and emit one partial sum per cluster and coefficient. The iterations never
shuffle vectors, regardless of cluster size, and only per-cluster sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2

from starwright.llm import hadamard
from starwright.llm.arrays import chunk_slices
from starwright.llm.inputs import quoted_col, deduplicate_by_id
from starwright.llm.runtime import Batches, map_batches, store, workspace
from starwright.operators.frames import literal_table

# Number of (vector, centroid) differences that the search holds in memory at once.
_PAIRS_PER_CHUNK = 1 << 15

_ASSIGNMENTS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint"
)


@dataclass(frozen=True)
class ClusteringResult:
    """Result of ``cluster_embeddings``. Distances are squared, and centroids are quantized like the vectors.

    Attributes:
        assignments: One row per ``vec_id``, with its ``cluster`` and its ``distance`` to the centroid.
        clusters: One row per ``cluster``, with its ``centroid``, ``size`` and ``cluster_inertia`` (sum of distances).
        inertia: The sum of all distances.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_embeddings(
    embeddings_df: DataFrame,
    clusters: int,
    rounds: int,
    seed: int = 0,
    dimensions: int = 64,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Cluster the vectors with k-means, quantizing each component x to the integer floor(scale * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in hash order. Each
    iteration assigns every vector to its nearest centroid (lowest index on ties) and updates the centroid of each
    non-empty cluster to its mean, rounded down. A final assignment follows the last iteration.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are dropped, as
    are rows with a null id. Rows are deduplicated by id, and other columns are ignored. With fewer vectors than
    ``clusters``, there is one cluster per vector, so empty input gives no clusters. The job fails if a distance
    overflows 64 bits.
    """
    if clusters < 1 or dimensions.bit_count() != 1:
        raise ValueError(
            "there must be a cluster at least, and the dimensions must be a power of two"
        )
    spark = embeddings_df.sparkSession
    vectors_df = embeddings_df.select(
        quoted_col(id_column).cast("bigint"),
        quoted_col(vector_column).cast("array<double>"),
    )
    is_valid = f"size(vector) = {dimensions} AND forall(vector, x -> abs(x) < double('infinity'))"
    vectors_df = deduplicate_by_id(
        vectors_df.toDF("vec_id", "vector").where(is_valid), "vec_id", "vector"
    )

    with workspace(spark) as stage:
        transformed_df = stage(
            map_batches(
                vectors_df,
                _quantize,
                "vec_id bigint, coefficients array<bigint>",
                scale=scale,
            )
        )
        ordered_df = transformed_df.orderBy(
            sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        )
        centroids = np.array(
            [row.coefficients for row in ordered_df.take(clusters)], np.int64
        ).reshape(-1, dimensions)
        for _ in range(rounds):
            centroids = _update_centroids(transformed_df, centroids)
        assignments_df = store(
            map_batches(
                transformed_df, _assign, _ASSIGNMENTS_SCHEMA, centroids=centroids
            )
        )

    totals = {
        row[0]: row[1:]
        for row in assignments_df.groupBy("cluster")
        .agg(count("*"), F.sum("distance"))
        .collect()
    }
    components = (hadamard.transform(centroids.astype(object)) // dimensions).tolist()
    cluster_rows = [
        (cluster_id, centroid, *totals.get(cluster_id, (0, 0)))
        for cluster_id, centroid in enumerate(components)
    ]
    return ClusteringResult(
        assignments_df,
        literal_table(spark, cluster_rows, _CLUSTERS_SCHEMA),
        sum(row[-1] for row in cluster_rows),
    )


def _update_centroids(transformed_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. The transform is linear, so coefficient sums give component sums."""
    dimensions = centroids.shape[1]
    partial_sums_df = map_batches(
        transformed_df, _add_up, "cell int, total decimal(38,0)", centroids=centroids
    )
    totals = np.zeros((len(centroids), dimensions + 1), object)
    for cell, total in partial_sums_df.groupBy("cell").sum("total").collect():
        totals.flat[cell] = int(total)

    updated = centroids.copy()
    non_empty = np.flatnonzero(totals[:, -1])
    updated[non_empty] = hadamard.transform(
        hadamard.transform(totals[non_empty, :-1])
        // (dimensions * totals[non_empty, -1:])
    )
    return updated


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _quantize(batches: Batches, scale: int) -> Batches:
    for batch in filter(len, batches):
        vectors = np.floor(scale * _to_matrix(batch["vector"]))
        dimensions = vectors.shape[1]
        if np.abs(vectors).max() * dimensions * _PAIRS_PER_CHUNK >= 2**63:
            raise OverflowError(
                "a component is too large for exact sums; choose a smaller scale"
            )
        coefficients = hadamard.transform(vectors.astype(np.int64)).ravel()
        list_array = pa.ListArray.from_arrays(
            np.arange(0, vectors.size + 1, dimensions), coefficients
        )
        yield pa.record_batch({"vec_id": batch["vec_id"], "coefficients": list_array})


def _iter_nearest_centroids(
    batches: Batches, centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, coefficients, cluster labels and distances for each chunk of vectors."""
    for batch in batches:
        for chunk in chunk_slices(
            len(batch), max(_PAIRS_PER_CHUNK // len(centroids), 1)
        ):
            vectors = _to_matrix(batch["coefficients"][chunk])
            yield batch["vec_id"][chunk], vectors, *hadamard.find_nearest_centroids(
                vectors, centroids
            )


def _assign(batches: Batches, centroids: np.ndarray) -> Batches:
    for ids, _, labels, distances in _iter_nearest_centroids(batches, centroids):
        yield pa.record_batch(
            {"vec_id": ids, "cluster": labels.astype(np.int32), "distance": distances}
        )


def _add_up(batches: Batches, centroids: np.ndarray) -> Batches:
    """Yield the non-zero cells of a matrix with one row per cluster: its coefficient sums, then its vector count."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for _, vectors, labels, _ in _iter_nearest_centroids(batches, centroids):
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, vectors)
        totals += np.column_stack(
            [sums, np.bincount(labels, minlength=len(centroids))]
        ).astype(object)
    cells = np.flatnonzero(totals).astype(np.int32)
    yield pa.record_batch(
        {
            "cell": cells,
            "total": pa.array(totals.flat[cells].tolist(), pa.decimal128(38, 0)),
        }
    )
