"""How the operators run on the cluster: Arrow tasks, salts and stored intermediate results.

Each step is written to the shared scratch folder, so a lost executor costs only its running tasks. A step's
shuffle files are released once it is written, which makes the disk needed that of the largest step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starwright.session import configure_session
from starwright.sources.folders import temporary_folder
from starwright.sources.scratch import make_scratch_folder, get_shared_folder
from starwright.workers import ship_package_to_executors

Batches = Iterator[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]

ARROW_BATCH_BYTES = 3 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_saved_cleanup_conf: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_conf_lock = Lock()


def map_batches(
    rows: DataFrame, task: Callable[..., Batches], schema: str, **options: object
) -> DataFrame:
    """Run ``task(batches, **options)`` over the Arrow batches of each partition.

    An executor holds several copies of a batch outside its heap, so batches are kept to about
    ``ARROW_BATCH_BYTES`` unless the session has its own limit.
    """
    spark = rows.sparkSession
    ship_package_to_executors(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def run(batches: Batches) -> Batches:
        # The worker lives on beside those of later steps. Arrow shares NumPy's allocator, which gives memory back.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from task(batches, **options)
        pa.system_memory_pool().release_unused()

    run.__name__ = task.__name__  # The name that plans show.
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    task: Callable[..., pa.Table],
    schema: str,
    **options: object,
) -> DataFrame:
    """Run ``task(table, **options)`` on each group. The caller bounds the groups.

    Such groups take long for their bytes, so their partitions are kept from being merged by size.
    """
    ship_package_to_executors(rows.sparkSession)

    def run(group):
        return task(group, **options)

    run.__name__ = task.__name__
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(run, schema)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(parts: Column | int, *columns: str) -> Column:
    """A repeatable number from 0 to ``parts`` - 1 that spreads rows evenly."""
    return pmod(xxhash64(*columns), lit(parts))


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A semi-join or anti-join of wide rows with a column of ids, by the same plan at every size.

    The ids grow with the corpus, so they are never broadcast. A hash join at least spares the wide rows a sort.
    """
    return rows.join(ids.hint("shuffle_hash"), ids.columns, how)


def store(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into a scratch table that lasts as long as the application."""
    return write_table(rows, f"{make_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """A ``store`` function whose tables are removed when the block ends."""
    numbers = count()
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{next(numbers)}")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table, release the shuffles that made it, and read it back."""
    spark = configure_session(rows.sparkSession)
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Keep the option on while any of a session's writes runs. The last to end puts back what the first found."""
    with _cleanup_conf_lock:
        found = _saved_cleanup_conf.setdefault(spark, [])
        found.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, found.pop())
