"""Exact item co-occurrence counts for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
)

from starwright.functions.measures import row_count
from starwright.operators.grouping import skew_safe_join
from starwright.sources.scratch import materialize

# Baskets up to this size generate pairs from a single row; larger ones are split into blocks of about this size.
BLOCK_SIZE = 256


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must have distinct (basket, item) rows and is scanned several times. ``baskets_both``
    is the pair's support count; ``baskets_a`` and ``baskets_b`` are the support counts of each item.

    Very large baskets are counted exactly without enumerating all their pairs (prefix filtering). A frequent
    pair must also co-occur outside the ``min_support - 1`` largest baskets of either item, so those baskets
    are excluded per item during candidate generation, then counted for the candidate pairs only.
    """
    support = (
        basket_items.groupBy("item")
        .agg(row_count("baskets"))
        .where(col("baskets") >= min_support)
    )
    support = materialize(support)
    basket_items = basket_items.join(support, "item", "left_semi")
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(row_count("size"))
        .where(col("size") > block_size)
    )

    if large_baskets.isEmpty():
        pair_counts = _count_pairs(_tile_small_baskets(basket_items))
    else:
        large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        excluded = large_basket_items.withColumn(
            "place", row_number().over(size_window)
        ).where(f"place < {min_support}")
        tiles = _tile_small_baskets(
            basket_items.join(large_baskets, "basket", "left_anti")
        ).unionByName(
            _tile_large_baskets(
                large_basket_items.join(excluded, ["basket", "item"], "left_anti"),
                block_size,
            )
        )
        pair_counts = _add_excluded_basket_counts(
            materialize(_count_pairs(tiles)), excluded, large_basket_items
        )

    return (
        pair_counts.where(col("baskets_both") >= min_support)
        .join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
    )


def _tile_small_baskets(basket_items: DataFrame) -> DataFrame:
    """Build one tile (two item arrays to cross) per small basket."""
    baskets = (
        basket_items.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .where("size(items) > 1")
    )
    return baskets.selectExpr("items", "items AS other_items", "true AS same_block")


def _tile_large_baskets(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Build one tile per pair of blocks in each large basket, distributed across all tasks."""
    blocks = (
        basket_items.selectExpr("*", f"int(ceil(size / {block_size})) AS blocks")
        .groupBy("basket", "blocks", expr("pmod(hash(item), blocks) AS block"))
        .agg(collect_list("item").alias("items"))
    )
    left = blocks.selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "items",
    )
    right = blocks.selectExpr(
        "basket",
        "explode(sequence(0, block)) AS low",
        "block AS high",
        "items AS other_items",
    )
    join_keys = ["basket", "low", "high"]
    # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return tiles.selectExpr("items", "other_items", "low = high AS same_block")


def _count_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.withColumn("one", explode("items"))
        .withColumn("other", explode("other_items"))
        .where("one < other OR NOT same_block")
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(row_count("baskets_both"))
    )


def _add_excluded_basket_counts(
    candidates: DataFrame, excluded: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add to each candidate pair's count the baskets that contain both items but were excluded for either."""
    excluded_by_item = excluded.groupBy("item").agg(collect_list("basket"))
    joined = skew_safe_join(
        candidates, excluded_by_item.toDF("item_a", "of_a"), "item_a", "left"
    )
    joined = skew_safe_join(
        joined, excluded_by_item.toDF("item_b", "of_b"), "item_b", "left"
    )
    shared_baskets = joined.selectExpr(
        "item_a",
        "item_b",
        "explode(array_union(coalesce(of_a, array()), coalesce(of_b, array()))) AS basket",
    )
    for column in ("item_a", "item_b"):
        shared_baskets = shared_baskets.join(
            large_basket_items.withColumnRenamed("item", column),
            ["basket", column],
            "left_semi",
        )
    counts = candidates.unionByName(
        shared_baskets.selectExpr("item_a", "item_b", "1L AS baskets_both")
    )
    return counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets_both").alias("baskets_both")
    )
