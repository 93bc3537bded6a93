"""Check frequent pairs, edit-distance matching, connected components and shortest paths against brute force."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from starwright.operators.baskets import frequent_pairs
from starwright.operators.frames import literal_table
from starwright.operators.graphs import connected_components, shortest_paths
from starwright.operators.similarity import one_edit_pairs
from tests.support import assert_rows


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 256), (3, 4), (1, 4), (2, 1)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(-5, 25), rng.choice([1, 2, 3, 4, 5, 12, 28])))
        for _ in range(25)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        literal_table(spark, basket_items, "basket int, item int"),
        min_baskets,
        block_size,
    )
    assert_rows(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    # Enumerating all pairs in the two baskets that contain every item would take ten billion steps.
    basket_items_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L, id div 2)) AS basket", "id AS item"
    )
    assert_rows(
        frequent_pairs(basket_items_df, 3),
        [(item, item + 1, 3, 3, 3) for item in range(0, 100_000, 2)],
    )


@pytest.mark.parametrize("stretch", [1, 2, 512])
def test_one_edit_pairs_returns_each_pair_exactly_once(spark, stretch):
    texts = sorted(
        "".join(chars)
        for length in range(5)
        for chars in product("aá🎁", repeat=length)
    )

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    df = literal_table(spark, enumerate(reversed(texts)), "id int, text string")
    pairs_df = one_edit_pairs(df, "id", "text", stretch).select("a.text", "b.text")
    assert_rows(
        pairs_df, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


def test_one_edit_pairs_compares_long_strings_in_full(spark):
    base = "".join(random.Random(5).choices("abcdefgh", k=30_000))
    texts = [base, base[:-1] + "x", base[:1024] + "y" + base[1024:], base[:-3] + "zzz"]
    pairs_df = one_edit_pairs(
        literal_table(spark, enumerate(texts), "id int, text string"), "id", "text"
    )
    assert_rows(
        pairs_df.selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)"),
        [(0, 1), (0, 2)],
    )


@pytest.mark.parametrize(
    ("session", "edges_per_task"),
    [("spark", 10_000), ("spark", 20), ("spread_out", 20)],
)
def test_connected_components_of_long_chain_hub_and_random_edges(
    request, session, edges_per_task
):
    rng = random.Random(6)
    chain_edges = list(pairwise(range(400)))
    hub_edges = [(2**62, leaf) for leaf in range(1000, 1200)]
    random_edges = [(-rng.randrange(1, 200), -rng.randrange(1, 200)) for _ in range(90)]
    edges = chain_edges + hub_edges + random_edges + [(5000, 5000), *chain_edges[:3]]

    nodes_by_component = {}
    edges_df = literal_table(
        request.getfixturevalue(session), edges, "a bigint, b bigint"
    )
    for node, component in (
        connected_components(edges_df, edges_per_task)
        .select("node", "component")
        .collect()
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_shortest_paths_minimize_cost_then_hops_at_any_length(spark):
    ring = [(node, (node + 1) % 15, 1) for node in range(15)]
    shortcuts = [(0, 2, 2), (0, 14, 15), (0, 1, 9), (3, 3, 1), (20, 0, 1)]
    edges_df = literal_table(
        spark, ring + shortcuts, "source int, target int, cost int"
    )
    paths_df = shortest_paths(edges_df, literal_table(spark, [(0,), (0,)], "start int"))
    assert_rows(paths_df, [(0, node, node, node - (node >= 2)) for node in range(15)])
