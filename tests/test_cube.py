"""Tests that the sales cube expansion scales its partition count with the input, keeping task size bounded."""

import re

from starwright import Star
from starwright.reports import sales
from tests.support import assert_matches_sql, get_physical_plan


def test_cube_partition_count_scales_with_sale_lines(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sales, "CUBE_LINES_PER_TASK", 200)
    cube_df = sales.sales_cube(spark, small_dir)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(cube_df),
    )
    assert (
        int(num_partitions) * 200
        >= Star(spark, small_dir).sources.raw("sale_details").count()
    )
    assert_matches_sql(cube_df, "sales_cube", small_dir)
