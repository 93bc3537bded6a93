import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starwright.llm import hadamard
from starwright.llm.clustering import cluster_embeddings
from starwright.llm.queries import embedding_clusters
from tests.llm.corpus import collect_by_id, assign_ids, make_noisy_df

SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def reference_kmeans(embeddings, num_clusters, rounds, seed):
    """Return each valid vector's (cluster, distance) and the centroids, using exact Python integer arithmetic."""
    vectors = {
        key: [math.floor(256 * x) for x in vector]
        for key, vector in embeddings.items()
        if vector
        and len(vector) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    ids_by_hash = sorted(
        vectors, key=lambda key: sha256(f"{seed}:{key}".encode()).hexdigest()
    )
    centroids = [vectors[key] for key in ids_by_hash[:num_clusters]]

    def assign_clusters():
        nearest = (
            min((squared_distance(vector, c), i) for i, c in enumerate(centroids))
            for vector in vectors.values()
        )
        return {key: pair[::-1] for key, pair in zip(vectors, nearest)}

    for _ in range(rounds):
        assignments = assign_clusters()
        for cluster_id in {cluster for cluster, _ in assignments.values()}:
            members = [
                vectors[key] for key in vectors if assignments[key][0] == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return assign_clusters(), centroids


def assert_matches_reference(spark, embeddings, num_clusters, rounds):
    df = make_noisy_df(spark, list(embeddings.items()), SCHEMA, (None, [0.5] * 64))
    result = cluster_embeddings(
        df.selectExpr("*", "0 AS vector", "0 AS cluster"), num_clusters, rounds, seed=7
    )
    assignments, centroids = reference_kmeans(embeddings, num_clusters, rounds, seed=7)
    cluster_dists = [
        [dist for cluster, dist in assignments.values() if cluster == i]
        for i in range(len(centroids))
    ]
    assert collect_by_id(result.assignments) == assignments
    assert collect_by_id(result.clusters) == {
        i: (centroids[i], len(dists), sum(dists))
        for i, dists in enumerate(cluster_dists)
    }
    assert result.inertia == sum(map(sum, cluster_dists))


def test_hadamard_transform_scales_distances_and_is_self_inverse():
    vectors = np.random.default_rng(0).integers(-300, 300, (2, 64))
    coefficients = hadamard.transform(vectors)
    assert squared_distance(*coefficients) == 64 * squared_distance(*vectors)
    assert (hadamard.transform(coefficients) == 64 * vectors).all()
    assert (np.diff(hadamard.transform(np.eye(64, dtype=int))) != 0).sum(
        axis=1
    ).tolist() == list(range(64))


@pytest.mark.parametrize(
    ("length", "reach"), [(64, 1), (64, 200), (64, 2**27), (1, 3), (4, 2)]
)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(length, reach):
    vectors, centroids = np.random.default_rng(1).integers(
        -reach, reach, (2, 60, length)
    )
    distances = [
        [squared_distance(vector, centroid) for centroid in centroids.tolist()]
        for vector in vectors.tolist()
    ]
    nearest, min_distances = hadamard.find_nearest_centroids(
        hadamard.transform(vectors), hadamard.transform(centroids)
    )
    assert list(zip(nearest, min_distances)) == [
        (row.index(min(row)), min(row)) for row in distances
    ]


def test_distant_centroids_are_pruned_early():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-200, 200, (40, 64))
    vectors = centroids + rng.integers(-20, 20, centroids.shape)
    full_distances = 64 * ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    fully_computed = (
        hadamard.compute_pruned_distances(
            hadamard.transform(vectors), hadamard.transform(centroids)
        )
        == full_distances
    )
    assert (fully_computed == np.eye(40, dtype=bool)).all()


def test_handles_edge_case_vectors_duplicates_and_empty_clusters(spread_out):
    vectors = np.random.default_rng(3).normal(0, 0.2, (120, 64)).tolist()
    invalid = [
        None,
        [],
        [0.1] * 63,
        [0.1] * 65,
        *([0.1] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    extreme = [[0.0] * 64, [-1e-9] * 64, [3e5] + [0.0] * 63]
    assert_matches_reference(
        spread_out,
        assign_ids([*vectors, *invalid, *extreme, *[vectors[0]] * 70]),
        12,
        rounds=3,
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_clusters(spark, count):
    assert_matches_reference(
        spark, assign_ids([[i / 4] * 64 for i in range(count)]), 5, rounds=1
    )


def test_sample_embedding_clusters_match_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet")
    assignments, centroids = reference_kmeans(
        dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())), 40, 5, 2
    )
    inertias = [
        sum(dist for cluster, dist in assignments.values() if cluster == i)
        for i in range(40)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = {
        key: (cluster, dist, inertias[cluster], sum(inertias), digests[cluster])
        for key, (cluster, dist) in assignments.items()
    }
    assert collect_by_id(embedding_clusters(spark, small_dir)) == expected
