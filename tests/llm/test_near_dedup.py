import random
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_copies
from starwright.llm import queries
from starwright.llm.arrays import splitmix64_mix, lengths_to_offsets
from starwright.llm.darts import (
    WeightedSets,
    compute_dart_signatures,
    build_shingle_sets,
)
from starwright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    random_text,
    load_sample_texts,
    reference_components,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def expected_clusters(texts, is_candidate=lambda a, b: True):
    sets = {key: shingles(text) for key, text in texts.items()}
    pairs = (
        (a, b)
        for a, b in combinations(sets, 2)
        if is_candidate(a, b) and not sets[a].keys().isdisjoint(sets[b])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if (sets[a] & sets[b]).total() / (sets[a] | sets[b]).total() >= 0.8
    ]
    clusters = reference_components(sets, edges)
    return {
        key: (cluster, list(clusters.values()).count(cluster), key == cluster)
        for key, cluster in clusters.items()
    }


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_weighted_sets(*weights):
    elements = np.concatenate(
        [np.sort(splitmix64_mix(np.arange(len(w), dtype=np.uint64))) for w in weights]
    )
    return WeightedSets(
        elements, np.concatenate(weights), lengths_to_offsets([len(w) for w in weights])
    )


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (5, 0.01), (40, 1), (3000, 3), (20, 5000)]
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(elements, scale):
    a, b = scale * np.random.default_rng(elements).uniform(0.1, 2, (2, elements))
    signatures = compute_dart_signatures(make_weighted_sets(a, b), 2000)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.04
    )
    assert np.array_equal(
        compute_dart_signatures(make_weighted_sets(b), 2000)[0], signatures[1]
    )


def test_shingle_counts_cover_full_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b " * 50,
        f"{random_text(1, 30_000)} " * 3,
    ]
    sets = build_shingle_sets(pa.array(texts), 5)
    for i, text in enumerate(texts):
        assert sorted(sets[i][1]) == sorted(shingles(text).values())


def test_clusters_match_brute_force(spread_out):
    long_text = random_text(1, 20_000)
    boilerplate = random_text(2, 80)
    chain = [random_text(3, 200)]
    for seed in range(8):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *("ONE ", "a b c d e f g h i", "a b c d e f g h", "a b c d e f g"),
            *(
                long_text,
                apply_random_edits(long_text, 0, 100),
                long_text[:50_000] + random_text(4, 10_000),
            ),
            *chain[::-1],
            *(
                apply_random_edits(random_text(5, 150), seed, seed % 4)
                for seed in range(60)
            ),
            *(
                f"{boilerplate} {random_text(seed, 4 + seed % 30)}"
                for seed in range(100, 160)
            ),
        ]
    )
    assert collect_by_id(
        find_near_duplicates(documents(spread_out, texts), block_bytes=16_000)
    ) == expected_clusters(texts)


@pytest.mark.parametrize("block_bytes", [10_000, 1_000_000])
def test_finds_all_pairs_when_bucket_leader_matches_no_member(spark, block_bytes):
    common_prefix = random_text(1, 300)
    pages = [f"{common_prefix} {random_text(seed, 45)}" for seed in range(10, 22)]
    near_duplicates = [
        apply_random_edits(page, seed, 1) for seed in range(3) for page in pages[2:]
    ]
    texts = assign_ids([*pages, *near_duplicates, common_prefix + random_text(5, 99)])
    bucket_by_id = dict(
        zip(
            texts,
            compute_dart_signatures(build_shingle_sets(pa.array(texts.values()), 5), 1)[
                :, 0
            ],
        )
    )
    assert max(Counter(bucket_by_id.values()).values()) > 25
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(bands=1, band_size=1), block_bytes
    )
    assert collect_by_id(result_df) == expected_clusters(
        texts, lambda a, b: bucket_by_id[a] == bucket_by_id[b]
    )


def test_whitespace_variants_share_a_cluster(spark):
    text = random_text(1, 300)
    wrapped = textwrap.fill(text, 40)
    texts = dict(
        enumerate(
            [
                text,
                wrapped,
                wrapped.replace("\n", "\r\n"),
                text.replace(" ", "\t"),
                random_text(2, 300),
            ]
        )
    )
    assert collect_by_id(
        find_near_duplicates(documents(spark, texts))
    ) == expected_clusters(texts)
    assert sorted(
        collect_by_id(drop_near_copies(spark, documents(spark, texts), ""))
    ) == [0, 4]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, {})).isEmpty()


def test_sample_document_clusters_match_brute_force(spark, small_dir):
    assert collect_by_id(queries.near_copies(spark, small_dir)) == expected_clusters(
        load_sample_texts(small_dir)
    )
