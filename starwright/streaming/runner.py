"""Helpers for streaming incoming files into warehouse tables.

Duplicates and late rows can arrive at any time, and a bad timestamp far in the future would advance a watermark
past every valid row. These streams therefore use no watermark and keep their state in partition-pruned warehouse
tables, rather than in a state store that would grow without bound. On restart, Spark replays any uncommitted
batch from the checkpoint, so every sink is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starwright.model.specs import TableSpec
from starwright.plans.star import Star
from starwright.sources.warehouse import Transform

BATCHES_PER_COMPACTION = 32


def arriving(star: Star, table: str) -> DataFrame:
    """Read an extract's files as a streaming DataFrame with its declared schema."""
    return star.sources.stream(table, star.settings.max_files_per_batch)


def keep_latest(
    spec: TableSpec, latest: Transform, star: Star, batch: DataFrame, batch_no: int
) -> None:
    """Write a batch to a merge-on-read table, whose readers apply ``latest`` to select the current rows per key.

    Each batch appends only its own latest rows, without rewriting existing files. The table is compacted
    periodically to bound the number of superseded rows that readers have to scan.
    """
    star.warehouse.append(spec, latest(batch))
    if (batch_no + 1) % BATCHES_PER_COMPACTION == 0:
        star.warehouse.compact(spec, latest)


def start_stream(star: Star, name: str, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query from its warehouse checkpoint. With no trigger interval, it stops after the available files."""
    interval = star.settings.trigger_interval
    writer = writer.option(
        "checkpointLocation", f"{star.warehouse.root}/_checkpoints/{name}"
    )
    return writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    ).start()


def run_stream(
    star: Star,
    name: str,
    stream_df: DataFrame,
    sink: Callable[[Star, DataFrame, int], None],
) -> None:
    """Call ``sink(star, batch, batch_no)`` for each micro-batch, resuming after the last committed one.

    Static tables are reopened for each batch, so a long-running stream picks up their new rows. A malformed
    file fails its batch, which stays uncommitted until the file is fixed.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        refreshed_star = star.reopened()
        refreshed_star.sources.verify(star.sources.streamed)
        sink(refreshed_star, batch, batch_no)

    query = start_stream(star, name, stream_df.writeStream.foreachBatch(process_batch))
    try:
        query.awaitTermination()
    finally:
        query.stop()
