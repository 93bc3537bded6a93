"""Tests for keys, constraints, deduplication and data quality checks on small example tables."""

import pytest

from starwright.functions.text import filled_key
from starwright.model.specs import INT, TEXT, Field, TableSpec
from starwright.operators import integrity
from starwright.operators.duplicates import deduplicate, find_duplicates
from starwright.operators.frames import literal_table
from tests.support import assert_rows, collect_column

SHELVES = TableSpec("shelves", "Shelves.", (Field("number", INT),), key=("number",))
BOOKS = TableSpec(
    "books",
    "Books.",
    (
        Field("id", INT),
        Field("shelf", INT, references=SHELVES),
        Field("title", TEXT, required=True, max_length=3),
    ),
    key=("id",),
)
FOREIGN_KEYS = BOOKS.foreign_keys()


@pytest.fixture
def tables(spark):
    books = [
        (1, 1, "a"),
        (2, 9, "A "),
        (3, None, "a"),
        (4, 1, " "),
        (5, 1, ""),
        (6, 1, None),
    ]
    return {
        "shelves": literal_table(spark, [(1,)], SHELVES.schema),
        "books": literal_table(spark, books, BOOKS.schema),
    }


def test_null_foreign_key_is_neither_valid_nor_orphaned(tables):
    books_df = tables["books"]
    assert sorted(
        collect_column(
            integrity.filter_valid_foreign_keys(books_df, tables, FOREIGN_KEYS), "id"
        )
    ) == [1, 4, 5, 6]
    assert collect_column(
        integrity.flag_orphans(books_df, "orphan", tables, FOREIGN_KEYS).where(
            "orphan"
        ),
        "id",
    ) == [2]
    orphans_df = integrity.find_orphan_rows(books_df, tables, *FOREIGN_KEYS)
    assert_rows(orphans_df, [(9, 2, "A ", "shelf", 9, "shelves")])
    assert_rows(
        integrity.count_foreign_key_violations(tables, FOREIGN_KEYS),
        [("books", "shelf", "shelves", 6, 1, 1)],
    )


def test_null_foreign_key_is_not_orphaned_when_parent_table_is_empty(tables):
    flagged_df = integrity.flag_orphans(
        tables["books"], "orphan", {"shelves": tables["shelves"].limit(0)}, FOREIGN_KEYS
    )
    assert collect_column(flagged_df.where("NOT orphan"), "id") == [3]


def test_blank_values_are_not_treated_as_duplicates(tables):
    books_df = tables["books"].drop("shelf")
    title_key = filled_key("title")
    assert_rows(
        find_duplicates(books_df, title_key, "id"),
        [(1, "a", 1), (2, "A ", 1), (3, "a", 1)],
    )
    assert_rows(
        deduplicate(books_df, title_key, "id", "copies"),
        [(1, "a", 3), (4, " ", 1), (5, "", 1), (6, None, 1)],
    )
