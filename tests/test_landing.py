"""Streaming and batch ingestion of text extracts with malformed records. All test data is synthetic."""

from datetime import datetime
from decimal import Decimal
from queue import Queue

import pytest
from pyspark.sql.types import DataType

from starwright import Star, jobs
from starwright.sources.extracts import SchemaMismatch, Sources
from starwright.sources.lenient import is_widening_cast
from starwright.streaming.landing import (
    LandingListener,
    land,
    landing_report,
    read_quarantined_records,
    read_staged_rows,
    start_landing,
)
from tests.support import assert_rows, run_job, collect_column

HEADER = "supplier_id,supplier_name,contact,phone,address"
VALID_RECORDS = {
    '1,"Two\nlines, ""quoted""","",\\N, padded ': (
        1,
        'Two\nlines, "quoted"',
        "",
        None,
        " padded ",
    ),
    "2,Ñandú 🙂,a,b,c": (2, "Ñandú 🙂", "a", "b", "c"),
}
MALFORMED_RECORDS = ["n/d,Norte,a,b,c", "3,too,few", "4,too,many,values,in,it"]


def write_file_atomically(directory, name, *lines):
    """Write to a temporary file and rename it, since producers must never expose a partial file."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    (directory / "arriving").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (directory / "arriving").rename(path)


@pytest.fixture
def inbox(spark, tmp_path, settings):
    write_file_atomically(
        tmp_path,
        "suppliers.csv/first.csv",
        HEADER,
        MALFORMED_RECORDS[0],
        *VALID_RECORDS,
        *MALFORMED_RECORDS[1:],
    )
    return Star(spark.newSession(), str(tmp_path), settings).reopened(
        source_format="csv"
    )


def select_records_with_file_names(df):
    return df.selectExpr("raw_record", "substring_index(source_file, '/', -1)")


def test_landing_stream_reports_progress_and_restarts_without_duplicates(
    inbox, tmp_path
):
    batches = Queue()
    listener = LandingListener(batches.put)
    inbox.spark.streams.addListener(listener)
    query = start_landing(
        inbox.reopened(trigger_interval="100 milliseconds"), "suppliers"
    )
    try:
        first = batches.get(timeout=120)
        write_file_atomically(
            tmp_path, "suppliers.csv/june/second.csv", HEADER, *VALID_RECORDS
        )
        second = batches.get(timeout=120)
        assert query.isActive
    finally:
        query.stop()
        inbox.spark.streams.removeListener(listener)
    metrics = [
        (batch.table, batch.batch_no, batch.rows_staged, batch.rows_quarantined)
        for batch in (first, second)
    ]
    assert metrics == [("suppliers", 0, 2, 3), ("suppliers", 1, 2, 0)]

    # Delete the second batch's commit so that it is replayed, as it would be after a crash.
    for name in ("1", ".1.crc"):
        (tmp_path / "warehouse/_checkpoints/landed_suppliers/commits" / name).unlink()
    write_file_atomically(tmp_path, "suppliers.csv/june/third.csv", HEADER, "5")
    land(inbox, {"suppliers": "csv"})
    assert_rows(
        read_staged_rows(inbox, "suppliers").drop("source_file"),
        [*VALID_RECORDS.values()] * 2,
    )
    expected_quarantined = [
        *((record, "first.csv") for record in MALFORMED_RECORDS),
        ("5", "third.csv"),
    ]
    assert_rows(
        select_records_with_file_names(read_quarantined_records(inbox, "suppliers")),
        expected_quarantined,
    )
    counts_df = landing_report(inbox, ["suppliers"]).select(
        "delivery", "records_read", "rows_staged", "null_cells"
    )
    assert_rows(counts_df, [("", 5, 2, 1), ("june", 3, 2, 1)])


def test_malformed_and_mistyped_json_records_are_quarantined(inbox, tmp_path):
    invalid_records = [
        '{"inventory_id": 2, "quantity": 1',
        '{"inventory_id": 3, "quantity": "many"}',
        "no JSON",
    ]
    valid_record = '{"inventory_id": 1, "updated_at": "2025-03-09T02:30:00.000001"}'
    write_file_atomically(
        tmp_path, "stock_readings.json/a.json", *invalid_records, valid_record
    )
    land(inbox, {"stock_readings": "json"})
    staged_df = read_staged_rows(inbox, "stock_readings").select(
        "inventory_id", "updated_at"
    )
    assert_rows(staged_df, [(1, datetime(2025, 3, 9, 2, 30, 0, 1))])
    assert_rows(
        select_records_with_file_names(
            read_quarantined_records(inbox, "stock_readings")
        ),
        [(record, "a.json") for record in invalid_records],
    )


def test_batch_load_quarantines_malformed_records_when_enabled(inbox):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        run_job(jobs.load_dim_supplier, inbox)
    assert sorted(
        collect_column(
            run_job(jobs.load_dim_supplier, inbox, quarantine_unreadable=True),
            "supplier_id",
        )
    ) == [1, 2]
    quarantined_df = select_records_with_file_names(
        inbox.warehouse.open("unreadable_suppliers")
    )
    assert_rows(quarantined_df, [(record, "first.csv") for record in MALFORMED_RECORDS])
    assert (
        len(
            collect_column(
                inbox.reopened(quarantine_unreadable=True).sources["suppliers"],
                "contact",
            )
        )
        == 2
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_numeric_types_are_widened_when_enabled(spark, tmp_path, file_format):
    narrow_df = spark.sql(
        "SELECT 7S AS product_id, '' AS product_name, '' AS description, '' AS category, 1.5 AS price"
    )
    narrow_df.write.save(f"{tmp_path}/products.{file_format}", file_format)
    with pytest.raises(SchemaMismatch, match="product_id is smallint"):
        Sources(spark, tmp_path, file_format).verify(["products"])
    widened_df = Sources(spark, tmp_path, file_format, widen_types=True).where(
        "products", "product_id = 7 AND price > 1"
    )
    assert_rows(widened_df, [(7, "", "", "", Decimal("1.50"))])


def test_only_lossless_casts_count_as_widening(spark):
    lossless = ["int>bigint", "int>decimal(18,2)", "decimal(17,1)>decimal(18,2)"]
    lossy = [
        "bigint>int",
        "bigint>decimal(18,2)",
        "decimal(9,3)>decimal(18,2)",
        "double>decimal(18,2)",
        "int>string",
    ]
    assert [
        pair
        for pair in lossless + lossy
        if is_widening_cast(*map(DataType.fromDDL, pair.split(">")))
    ] == lossless
