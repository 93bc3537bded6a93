import duckdb
import pytest

from starwright.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_copies", "url_verdicts", "archived_pages"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
    expected = conn.sql(statement)
    actual = query(spark, medium_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
