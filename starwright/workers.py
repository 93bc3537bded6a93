"""Distribute this package to the Python workers on the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starwright.sources.folders import write_file
from starwright.sources.scratch import make_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Zip this package and register it with ``addPyFile``, so Python workers can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{make_scratch_folder(spark)}/{package_dir.name}-tasks.zip"
    write_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
