"""Tests for ID intervals, range checksums, and the jobs that use them to prune reads."""

from datetime import datetime
from decimal import Decimal

import pytest

from starwright import jobs
from starwright.operators.frames import literal_table
from starwright.operators.intervals import IdIntervals
from tests.shop import MONDAY
from tests.support import (
    deliver,
    run_job,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
AUGUST = datetime(2025, 8, 1)
SEPTEMBER = datetime(2025, 9, 1)


def ids(spark, values):
    return literal_table(spark, [(value,) for value in values], "id bigint")


def make_sale_line(key, sale_id=1, product_id=1, quantity=1):
    return key, sale_id, product_id, quantity, Decimal(1), MONDAY


def test_intervals_separate_recent_ids_from_old_ids_and_outliers(spark):
    recent_ids = range(5_000_000_000, 5_000_000_500)
    batch_df = ids(spark, [LOWEST, 17, None, *recent_ids, HIGHEST])
    intervals = IdIntervals.covering(batch_df, "id", limit=4)
    assert intervals.bounds == (
        (LOWEST, LOWEST),
        (17, 17),
        (recent_ids[0], recent_ids[-1]),
        (HIGHEST, HIGHEST),
    )
    assert batch_df.where(intervals.hold("id")).count() == 503


def test_sparse_ids_are_covered_within_interval_limit(spark):
    batch_df = spark.range(5000).selectExpr("xxhash64(id) div (1 + id * id * id) AS id")
    intervals = IdIntervals.covering(batch_df, "id")
    assert (
        len(intervals.bounds) == 32
        and batch_df.where(intervals.hold("id")).count() == 5000
    )
    assert batch_df.where(
        IdIntervals.covering(ids(spark, [None]), "id").hold("id")
    ).isEmpty()
