"""Spark session setup and parallel execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

# Skewed joins rely on adaptive query execution to split hot keys, even at the cost of an extra shuffle.
REQUIRED_SPARK_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Keeping a file open per month partition lets a task skip the sort, and any resulting spill, before writing.
MAX_OPEN_FILES = 64
CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A build runs hundreds of stages; with the default cache size of 100, each run recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. On a cluster, leave the master and resource sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("starwright").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(
    spark: SparkSession, options: Mapping[str, str] = REQUIRED_SPARK_CONF
) -> SparkSession:
    """Apply the Spark options that the jobs rely on, without overriding values already set on the session."""
    for option, value in options.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


def clone_session(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in the same application with the caller's config, such as storage credentials, plus ``options``."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for option, value in {**inherited_conf, **(options or {})}.items():
        if new_session.conf.isModifiable(option) or not option.startswith("spark."):
            new_session.conf.set(option, value)
    return new_session


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in the order of ``actions``. Failures are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
