"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.folders import make_temp_folder, temporary_folder

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"
COMPRESSION = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_OPTION, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors share"
        )
    context.setCheckpointDir(make_temp_folder(spark, f"file://{tempfile.gettempdir()}"))
    return context.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the Spark application exits."""
    return make_temp_folder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating lineage and giving Spark size statistics."""
    return _write_and_reload(rows, make_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so that a long-running stream doesn't accumulate scratch files."""
    with temporary_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        yield _write_and_reload(rows, folder)


@contextmanager
def passes() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` for loops. Each call deletes the previous result, and the last is deleted on exit."""
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield checkpoint


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
