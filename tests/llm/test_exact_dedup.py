import hashlib
import re

import pyarrow.parquet as pq

from starwright.llm.exact_dedup import DigestIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    physical_plan,
    random_text,
)

LONG_TEXT = random_text(1, 40_000)
WHITESPACE_VARIANTS = ["a b", "a\tb", "a \r\n b", "a b ", "A b", "a\u00a0b"]
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_VARIANTS,
        LONG_TEXT,
        LONG_TEXT + ".",
        *["hot"] * 40,
        LONG_TEXT,
    ]
)


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).digest()


def test_keeps_smallest_id_among_duplicates(spread_out, tmp_path):
    expected = {}
    for key, text in TEXTS.items():
        duplicate_ids = [
            other for other in TEXTS if digest(TEXTS[other]) == digest(text)
        ]
        expected[key] = (
            duplicate_ids[0],
            len(duplicate_ids),
            key == duplicate_ids[0],
            digest(text),
        )
    assert (
        collect_by_id(
            DigestIndex(spread_out, str(tmp_path)).deduplicate(
                documents(spread_out, TEXTS)
            )
        )
        == expected
    )


def test_invalid_utf8_and_duplicate_ids_resolve_deterministically(spark, tmp_path):
    # The invalid byte is synthetic test data.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF')), (2, 'a'), (2, 'b'), (2, NULL) AS docs (doc_id, text)"
    )
    result_df = (
        DigestIndex(spark, str(tmp_path)).deduplicate(docs).select("doc_id", "digest")
    )
    assert collect_by_id(result_df) == {1: (digest("a\ufffd"),), 2: (digest("b"),)}


def test_later_batches_deduplicate_against_stored_index_and_replay_is_idempotent(
    spark, tmp_path
):
    index_dir = tmp_path / "it's an index"
    DigestIndex(spark, str(index_dir), buckets=3).deduplicate(
        documents(spark, {10: "old", 11: "older"})
    )
    batch = documents(
        spark,
        {1: "old", 2: "new", 3: "new", **{key: str(key) for key in range(20, 50)}},
    )
    reopened = DigestIndex(spark, str(index_dir), buckets=7)
    first_run, replay = (
        collect_by_id(reopened.deduplicate(batch).drop("digest")) for _ in range(2)
    )

    assert first_run == replay
    assert [first_run[key] for key in (1, 2, 3)] == [
        (10, 1, False),
        (2, 2, True),
        (2, 2, False),
    ]
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in index_dir.glob("buckets_3/*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 33 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_sort_merge_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.deduplicate(documents(spark, {})).isEmpty()
    with index.registered() as table:
        plan = physical_plan(
            index.unseen(
                spark.range(9).selectExpr("binary(string(id)) AS digest"), table
            )
        )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
