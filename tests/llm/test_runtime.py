import pyarrow as pa

from starwright.llm.runtime import ARROW_BATCH_BYTES, filter_by_ids, map_batches, store
from starwright.session import run_in_parallel
from tests.llm.corpus import physical_plan


def test_filter_by_ids_does_not_broadcast_small_id_sets(spark):
    filtered_df = filter_by_ids(spark.range(5), spark.range(3), "left_anti")
    assert sorted(row.id for row in filtered_df.collect()) == [3, 4]
    assert "Broadcast" not in physical_plan(filtered_df)


def test_concurrent_writes_leave_session_config_unchanged(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    run_in_parallel(session, [lambda: store(session.range(10))] * 8)
    assert session.conf.get(config_key) == "false"


def test_map_batches_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = [
        row.size
        for row in map_batches(texts_df, get_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) > 200 * 100_000 and max(sizes) < 1.1 * ARROW_BATCH_BYTES
