"""Append-only streaming ingestion of extracts into typed staging tables. Callers start, monitor and stop the queries.

Every record is written to ``landed_<table>``: to the ``verdict=accepted`` partition with its declared types, or to
``verdict=quarantined`` with its raw text. A single file sink writes both and commits each batch's files to its
metadata log, which readers rely on. Batches are therefore atomic, and delivery is exactly-once across restarts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress

from starwright.functions.measures import sum_amounts, coalesce_zero, row_count
from starwright.model.extracts import SOURCE_TABLES
from starwright.model.specs import TEXT, Field, TableSpec
from starwright.operators.frames import union_with_table_name
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.lenient import RAW_RECORD, SOURCE_FILE
from starwright.sources.warehouse import ACCEPTED, QUARANTINED
from starwright.streaming.runner import start_stream

# Maps each hourly extract to the column summed for its control total.
LANDED_AMOUNT_COLUMNS = {
    "sale_details": "unit_price",
    "stock_readings": "quantity",
    "product_changes": "price",
}

_OBSERVATION_NAME = "landed_records"


@dataclass(frozen=True)
class LandedBatch:
    """Metrics for one micro-batch of a landing query."""

    table: str
    batch_no: int
    rows_staged: int
    rows_quarantined: int
    seconds: float

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> LandedBatch | None:
        """Build the metrics from a progress update. Return None if the query was idle or isn't a landing query."""
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        return metrics and cls(
            metrics[0], progress.batchId, *metrics[1:], progress.batchDuration / 1000
        )


class LandingListener(StreamingQueryListener):
    """Calls ``on_batch`` after each landing micro-batch in a session. Register it with ``spark.streams``."""

    def __init__(self, on_batch: Callable[[LandedBatch], None]) -> None:
        self._report = on_batch

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if batch := LandedBatch.of(event.progress):
            self._report(batch)

    def onQueryStarted(self, event: object) -> None:
        """No-op: only batch progress is reported."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: failures are raised by the query itself."""


def start_landing(star: Star, table: str) -> StreamingQuery:
    """Start a query that ingests an extract's unprocessed files, including those in subdirectories.

    If the settings have a trigger interval, the query runs until stopped. Records are not deduplicated.
    """
    is_malformed = isnotnull(RAW_RECORD)
    metrics = {
        "table": lit(table),
        "staged": count_if(~is_malformed),
        "quarantined": count_if(is_malformed),
    }
    records = star.sources.stream_records(table, star.settings.max_files_per_batch)
    labeled_df = records.withColumn(
        "verdict", when(is_malformed, QUARANTINED).otherwise(ACCEPTED)
    )
    observed_df = labeled_df.observe(
        _OBSERVATION_NAME, *(metric.alias(name) for name, metric in metrics.items())
    )
    target = _landing_table_spec(table).name
    writer = (
        observed_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", star.warehouse.path(target))
    )
    return start_stream(star, target, writer)


def read_staged_rows(star: Star, table: str) -> DataFrame:
    """Return the successfully parsed records with their source file name."""
    return (
        star.warehouse.read(_landing_table_spec(table))
        .where(col("verdict") == ACCEPTED)
        .drop(RAW_RECORD, "verdict")
    )


def read_quarantined_records(star: Star, table: str) -> DataFrame:
    """Return the raw text and source file name of each malformed record."""
    return (
        star.warehouse.read(_landing_table_spec(table))
        .where(col("verdict") == QUARANTINED)
        .select(RAW_RECORD, SOURCE_FILE)
    )


def land(star: Star, formats: Mapping[str, str]) -> None:
    """Ingest extracts concurrently, each in its given format, logging every batch until all queries terminate."""
    listener = LandingListener(logging.getLogger(__name__).info)
    with ExitStack() as stack:
        star.spark.streams.addListener(listener)
        stack.callback(star.spark.streams.removeListener, listener)
        queries = []
        for table, file_format in formats.items():
            queries.append(
                start_landing(star.reopened(source_format=file_format), table)
            )
            stack.callback(queries[-1].stop)
        # Poll the queries round-robin so a failure in any of them is raised while the others are still running.
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def landing_report(star: Star, tables: Iterable[str]) -> DataFrame:
    """Return control totals of the landed records per table and ``delivery`` (the file's subdirectory, if any)."""

    def compute_control_totals(table: str) -> DataFrame:
        fields = SOURCE_TABLES[table].fields
        is_staged = col("verdict") == ACCEPTED
        null_count = sum(count_if(is_staged & isnull(field.name)) for field in fields)
        text_lengths = (
            coalesce_zero(F.sum(length(field.name)))
            for field in fields
            if field.type == TEXT
        )
        delivery = regexp_extract(SOURCE_FILE, rf".*/{table}\.\w+/(.*)/", 1).alias(
            "delivery"
        )
        return (
            star.warehouse.read(_landing_table_spec(table))
            .groupBy(delivery)
            .agg(
                row_count("records_read"),
                count_if(is_staged).alias("rows_staged"),
                count_if(~is_staged).alias("rows_quarantined"),
                null_count.alias("null_cells"),
                sum(text_lengths, lit(0).cast("bigint")).alias("text_length"),
                coalesce_zero(
                    sum_amounts(LANDED_AMOUNT_COLUMNS.get(table, lit(0)))
                ).alias("amount"),
            )
        )

    return union_with_table_name(
        {table: compute_control_totals(table) for table in tables}
    )


def land_extracts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest new files from the hourly extracts into staging tables, quarantining malformed CSV and JSON records.

    Returns cumulative counts of records read, staged and quarantined per table and subdirectory, with control totals.
    """
    star = Star(spark, source_dir, settings)
    land(star, dict.fromkeys(LANDED_AMOUNT_COLUMNS, settings.source_format))
    return landing_report(star, LANDED_AMOUNT_COLUMNS)


def _landing_table_spec(table: str) -> TableSpec:
    return SOURCE_TABLES[table].variant(
        f"landed_{table}",
        Field(RAW_RECORD, TEXT, "The text of an unreadable record"),
        Field(SOURCE_FILE, TEXT, "The file that the record came in", required=True),
        Field(
            "verdict",
            TEXT,
            "Whether the record is staged or quarantined, which names its folder",
            required=True,
        ),
    )
