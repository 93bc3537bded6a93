import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starwright.llm import queries
from starwright.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    calibrate_beam_width,
    find_embedding_duplicates,
)
from starwright.llm.hnsw import HnswGraph
from tests.llm.corpus import (
    collect_by_id,
    assign_ids,
    reference_components,
    make_noisy_df,
)


def make_embeddings_df(spark, vectors):
    schema = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    return make_noisy_df(spark, list(vectors.items()), schema, (None, [1.0, 0.0]))


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_calibrated_beam_width_recalls_unseen_queries_and_grows_for_degraded_graph():
    rng = np.random.default_rng(0)
    nodes = units(rng.standard_normal((3000, 48)))
    query_vectors = units(nodes[:500] + 0.06 * rng.standard_normal((500, 48)))
    graph = HnswGraph.build(nodes)
    beam_width = calibrate_beam_width(graph, graph.units, 0.9, 0.98)
    assert (
        beam_width <= 128
        and (graph.search(query_vectors, beam_width)[0] == np.arange(500)[:, None])
        .any(axis=1)
        .mean()
        >= 0.96
    )

    graph.layers[0][:] = -1
    assert (
        calibrate_beam_width(graph, graph.units, 0.9, 0.98)
        >= len(nodes)
        > INITIAL_BEAM_WIDTH
    )


def test_cross_shard_recall_is_close_to_brute_force(spread_out):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1200, 32))
    near_duplicates = base_vectors[:300] + 0.4 * rng.standard_normal((300, 32))
    cluster = base_vectors[300] + 0.25 * rng.standard_normal((500, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                cluster,
                np.repeat(base_vectors[:2], 150, axis=0),
            ]
        )
    )
    is_similar = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(is_similar)).tolist()
    )

    actual = collect_by_id(
        find_embedding_duplicates(
            make_embeddings_df(spread_out, dict(enumerate(vectors.tolist()))),
            shard_rows=700,
        )
    )
    missed = is_similar.sum(axis=1) - [actual[key][0] for key in range(len(vectors))]
    assert missed.min() == 0 and missed.sum() <= 4
    assert (
        sum(
            actual[key][1:] != (component, key == component)
            for key, component in components.items()
        )
        <= missed.sum()
    )


def test_handles_edge_case_vectors_and_transitive_matches(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    polar_coords = ((1e300, 0), (1e-300, 0.4), (2, 0.8))
    chain = [
        [scale * math.cos(angle), scale * math.sin(angle)]
        for scale, angle in polar_coords
    ]
    vectors = assign_ids(
        [*chain, [1.0, 0.0, 0.0], [1.0, -0.0, 0.0], [-1.0, 0.0], [3.0], *invalid]
    )
    ids = list(vectors)
    expected = {key: (0, key, True) for key in ids}
    for key, degree, canonical_index in zip(ids, [1, 2, 1, 1, 1], [0, 0, 0, 3, 3]):
        expected[key] = (degree, ids[canonical_index], key == ids[canonical_index])
    assert (
        collect_by_id(find_embedding_duplicates(make_embeddings_df(spark, vectors)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, {})).isEmpty()


def test_sample_neighbor_counts_match_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = units(np.array([row.embedding for row in rows]))
    expected = dict(
        zip((row.vec_id for row in rows), (vectors @ vectors.T >= 0.9).sum(axis=1) - 1)
    )
    assert {
        key: values[0]
        for key, values in collect_by_id(
            queries.similar_embeddings(spark, small_dir)
        ).items()
    } == expected


def test_query_finds_pairs_just_above_threshold_and_none_below(spark, tmp_path):
    nodes, orthogonal = (
        units(part) for part in np.random.default_rng(2).standard_normal((2, 400, 64))
    )
    orthogonal = units(
        orthogonal - nodes * (orthogonal * nodes).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([[0.905], [0.895]], 200, axis=0)
    vectors = np.vstack([nodes, cosines * nodes + np.sqrt(1 - cosines**2) * orthogonal])
    pq.write_table(
        pa.table({"vec_id": range(800), "embedding": vectors.tolist()}),
        tmp_path / "embeddings.parquet",
    )
    dropped = collect_by_id(
        queries.similar_embeddings(spark, str(tmp_path)).where("NOT kept")
    )
    assert (
        len(dropped) >= 196
        and dropped.items()
        <= {400 + key: (1, key, False) for key in range(200)}.items()
    )
