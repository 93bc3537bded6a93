import pytest
from pyspark.sql.functions import spark_partition_id

from starwright.llm.salting import salted_join
from tests.support import row_multiset


@pytest.fixture
def skewed(spread_out):
    """Return skewed rows (a third with key 0, a sixth with key 1) and the row counts for all but one key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 WHEN id > 10 THEN id END AS key"
    df = spread_out.range(6000).selectExpr("id", key_expr)
    return df, df.groupBy("key").count().where("key IS DISTINCT FROM 11")


@pytest.mark.parametrize("hot_keys", [0, 1, 100])
def test_salted_join_matches_plain_join_for_any_number_of_hot_keys(skewed, hot_keys):
    df, counts_df = skewed
    joined_df = salted_join(
        df, counts_df, counts_df.selectExpr("key", "ceil(count / 20)"), ["id"], hot_keys
    )
    assert joined_df.columns == ["key", "id", "count"] and row_multiset(
        joined_df
    ) == row_multiset(df.join(counts_df, "key"))


def test_hot_key_rows_are_spread_across_all_partitions(skewed):
    df, counts_df = skewed
    joined_df = salted_join(
        df, counts_df, counts_df.selectExpr("key", "ceil(count / 20)"), ["id"]
    )
    partition_counts = row_multiset(joined_df.select("key", spark_partition_id()))
    hot_key_counts = [count for (key, _), count in partition_counts.items() if key == 0]
    assert len(hot_key_counts) == 5 and max(hot_key_counts) < sum(hot_key_counts) / 3
