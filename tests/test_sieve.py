"""Small updates and deletes shuffle few unaffected rows and stay correct even if the bitmap filter is saturated."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starwright.model.schema import FACT_SALES
from starwright.operators import sieve
from starwright.operators.duplicates import move_to_survivors
from starwright.sources.warehouse import Warehouse
from tests.support import row_multiset, count_shuffled_rows

NUM_LINES = 5000


@pytest.fixture
def stored(spread_out, settings):
    warehouse = Warehouse(spread_out, settings.warehouse_dir)
    columns = (
        "id AS sale_line_id",
        "nullif(id, 0) AS customer_id",
        "make_date(2025, 1 + id % 2, 1) AS month_start",
    )
    warehouse.replace(FACT_SALES, spread_out.range(NUM_LINES).selectExpr(*columns))
    return warehouse


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_candidate_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(-200, 200).selectExpr("nullif(id div 2, 50) AS id")
    ids_df = spark.range(-40, 40).selectExpr("int(id div 2) AS id")
    candidates_df, unmatched_df = sieve.split_by_candidate_ids(df, ids_df)
    assert row_multiset(candidates_df) + row_multiset(unmatched_df) == row_multiset(df)
    assert row_multiset(sieve.semi_join_ids(df, ids_df)) == row_multiset(
        df.join(ids_df, "id", "left_semi")
    )


def test_deleting_keys_does_not_shuffle_unaffected_rows(stored):
    keys_df = stored.spark.range(3).toDF("sale_line_id")
    assert (
        0
        < count_shuffled_rows(
            stored.spark, lambda: stored.delete_keys(FACT_SALES, keys_df)
        )
        < NUM_LINES / 10
    )
    assert stored.read(FACT_SALES).agg(count("*"), F.min("sale_line_id")).first() == (
        NUM_LINES - 3,
        3,
    )


def test_remapping_customer_ids_does_not_shuffle_unaffected_rows(stored):
    merges_df = stored.spark.range(1, 4).selectExpr(
        "id AS customer_id", "7L AS survivor_id"
    )
    remap_ids = partial(move_to_survivors, merges=merges_df, column="customer_id")
    update = partial(
        stored.update,
        FACT_SALES,
        ["customer_id"],
        remap_ids,
        only=[merges_df.select("customer_id")],
    )
    assert 0 < count_shuffled_rows(stored.spark, update) < NUM_LINES / 10
    assert stored.read(FACT_SALES).selectExpr(
        "count(*)", "count_if(customer_id = 7)"
    ).first() == (NUM_LINES, 4)
