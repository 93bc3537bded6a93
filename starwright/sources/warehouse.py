"""Warehouse tables: plain Parquet directories under one root, written with Spark's built-in save modes.

Parquet files are immutable, so ``replace``, ``merge``, ``update`` and ``delete`` rewrite the affected partitions
with a dynamic partition overwrite. Spark stages the output and commits it only after every task has succeeded,
so a lost executor or a failed job leaves the table unchanged. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from secrets import randbelow
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from starwright.model.specs import INT, TableSpec
from starwright.operators.frames import literal_table, union_all
from starwright.operators.sieve import split_by_candidate_ids
from starwright.session import (
    CONCURRENT_WRITER_CONF,
    run_in_parallel,
    configure_session,
)
from starwright.sources.folders import list_visible_entries
from starwright.sources.layout import cluster_for_write
from starwright.sources.notes import MetadataStore
from starwright.sources.scratch import COMPRESSION, staged

Transform = Callable[[DataFrame], DataFrame]

# Formats that preserve newlines, leading and trailing whitespace, and null versus empty strings.
FILE_FORMATS = ("parquet", "orc", "json")

ACCEPTED, QUARANTINED = "accepted", "quarantined"
BUCKET = "bucket"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableState:
    """Table metadata persisted for downstream jobs.

    Attributes:
        loaded: False if the table was created but never loaded. A load from an empty source still counts.
        cleansed: Whether the values are cleansed, in which case new rows must be cleansed too.
        merged: Whether duplicate members have been merged since the last full load.
        screened: Whether all rows satisfy the table's constraints, in which case new rows must too.
        load_no: The number of full loads. Markers recorded before the latest full load no longer apply.
        loaded_at: The as-of timestamp of the latest full load.
        removals: The number of deletes and overwrites started. While unchanged, the table has only grown.
        buckets: The bucket count, if it overrides the one in the table spec.
    """

    loaded: bool = True
    cleansed: bool = False
    merged: bool = False
    screened: bool = False
    load_no: int = 0
    loaded_at: str | None = None
    removals: int = 0
    buckets: int | None = None

    @property
    def generation(self) -> tuple[int, int]:
        """A version that changes whenever rows may have been removed from the table."""
        return self.load_no, self.removals


class Warehouse:
    """Reads and writes the tables under ``root``, one directory per table.

    ``buckets`` overrides the bucket count of new tables whose spec declares more than one. ``pre_write_hook``
    is called before rows are written to a table that has a spec, and can abort the write by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        pre_write_hook: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = configure_session(spark, CONCURRENT_WRITER_CONF)
        self.root = str(root).rstrip("/")
        self.notes = MetadataStore(spark, f"{self.root}/_notes")
        self._buckets = buckets
        self._before_write = pre_write_hook

    def path(self, table: str) -> str:
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a table name")
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        return any(list_visible_entries(self.spark, self.path(table)))

    def is_loaded(self, table: str) -> bool:
        """Return whether the table exists and has been loaded from its sources, rather than just created."""
        return self.has(table) and self.state(table).loaded

    def state(self, table: str) -> TableState:
        return TableState(**self.notes.read(table))

    def set_state(self, table: str, **changes: object) -> None:
        current_state = asdict(self.state(table))
        if current_state | changes != current_state:
            self.notes.write(table, current_state | changes)

    def bucket_count(self, spec: TableSpec) -> int:
        """Return the number of hash buckets the table has or will be created with, or 0 if it isn't bucketed."""
        if not spec.buckets:
            return 0
        override = (
            self._buckets if spec.buckets > 1 and not self.has(spec.name) else None
        )
        return override or self.state(spec.name).buckets or spec.buckets

    def table_names(self) -> list[str]:
        names = list_visible_entries(self.spark, self.root)
        return sorted(name for name in names if name.isidentifier() and self.has(name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, returning an empty DataFrame if it doesn't exist yet."""
        return self.scan(spec).to(spec.schema)

    def scan(self, spec: TableSpec) -> DataFrame:
        """Read the table with its partition columns, as a file scan that exposes ``_metadata``."""
        schema = (
            StructType([*spec.schema, StructField(BUCKET, INT)])
            if spec.buckets
            else spec.schema
        )
        if not self.has(spec.name):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(spec.name))

    def open(self, table: str) -> DataFrame:
        """Read any table by name, inferring the schema from its files."""
        return self.spark.read.load(self.path(table), self.format_of(table))

    def format_of(self, table: str) -> str:
        extension = next(
            list_visible_entries(self.spark, self.path(table)), ""
        ).rpartition(".")[-1]
        return extension if extension in FILE_FORMATS else "parquet"

    def save(
        self, table: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table that needs no spec, such as a report, and read it back."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"can't store a table as {file_format!r}; use {', '.join(FILE_FORMATS)}"
            )
        rows.write.save(self.path(table), file_format, "overwrite")
        return self.spark.read.load(self.path(table), file_format, rows.schema)

    def save_screened(
        self, table: str, rows: DataFrame, is_rejected: Column
    ) -> DataFrame:
        """Write rows to the ``verdict=accepted`` and ``verdict=quarantined`` partitions and return the latter.

        A single write produces both, so the rows are computed once and each lands in exactly one partition.
        """
        labeled_df = rows.withColumn(
            "verdict", when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
        )
        labeled_df.write.option("partitionOverwriteMode", "static").parquet(
            self.path(table), "overwrite", "verdict"
        )
        stored_df = self.spark.read.schema(labeled_df.schema).parquet(self.path(table))
        return stored_df.where(col("verdict") == QUARANTINED).drop("verdict")

    def create(self, spec: TableSpec) -> bool:
        """Create an empty table if it doesn't exist. Return whether it was created."""
        if self.has(spec.name):
            return False
        self._choose_buckets(spec)
        self.set_state(spec.name, loaded=False)
        self._write_empty(spec, self._folder(spec))
        return True

    def replace(
        self,
        spec: TableSpec,
        rows: DataFrame,
        clustered: bool = False,
        cleansed: bool = False,
        as_of: datetime | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Run a full load: overwrite the table with ``rows`` and read it back.

        If computing the rows fails, the table is unchanged. ``clustered`` applies the same layout as ``cluster``.
        Otherwise, ``arranged`` skips the rebalance and writes the rows with their current partitioning.
        """
        if clustered:
            with staged(rows.to(spec.schema)) as staged_df:
                arranged, options = cluster_for_write(spec, staged_df)
                self._overwrite(spec, arranged, True, **options)
            self._note_layout(spec)
        else:
            self._overwrite(spec, rows, arranged)
        if not self.has(spec.name):
            self._write_empty(spec, self._folder(spec))
        load_metadata = {
            "load_no": self.state(spec.name).load_no + 1,
            "loaded_at": as_of and as_of.isoformat(),
        }
        self.set_state(
            spec.name, cleansed=cleansed, merged=False, screened=False, **load_metadata
        )
        return self.read(spec)

    def cluster(self, spec: TableSpec) -> None:
        """Cluster a table for lookups, as described in ``sources.layout``. This also compacts small files.

        Only partitions whose files have changed since the last clustering are rewritten.
        """
        saved_checksums = self.notes.read(f"layout-{spec.name}")
        changed = [
            folder
            for folder, checksum in self._listings(spec).items()
            if saved_checksums.get(folder) != checksum
        ]
        if changed:
            clustered_df, options = cluster_for_write(
                spec,
                self.scan(spec).where(_folder_filter(spec, changed)).to(spec.schema),
            )
            self._swap_in(spec, clustered_df, True, **options)
            self._note_layout(spec)

    def compact(self, spec: TableSpec, reduce_fn: Transform) -> None:
        """Rewrite a table with ``reduce_fn``, which must keep at least one row per value of the first key column."""
        self._swap_in(spec, reduce_fn(self.read(spec)), arranged=False)

    def append(
        self,
        spec: TableSpec,
        rows: DataFrame,
        arranged: bool = False,
        written: Observation | None = None,
    ) -> None:
        """Append rows to a table. The write tasks report the row count in the ``rows`` metric of ``written``."""
        # A unique attempt id stops the commit from picking up task output left by an interrupted append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + randbelow(2**31 - 1))
        }
        self._write(spec, rows, "append", arranged, written, **attempt_options)

    def append_new(
        self,
        spec: TableSpec,
        batch_df: DataFrame,
        among: Column | None = None,
        written: Observation | None = None,
    ) -> Column:
        """Append only the rows whose key isn't in the table yet, so replaying a batch is idempotent.

        ``among`` is a pruning filter that must match every existing row whose key is in the batch. If omitted,
        the batch is staged to find its partitions, and only those are scanned. Returns the filter used.
        """
        if among is None and self.has(spec.name):
            with staged(batch_df) as batch_df:
                return self.append_new(
                    spec,
                    batch_df,
                    _partition_filter(spec, self._partitions_of(spec, batch_df)),
                    written,
                )

        among = lit(True) if among is None else among
        existing_keys = self.scan(spec).where(among).select(*spec.key)
        new_df = (
            batch_df
            if existing_keys.isEmpty()
            else batch_df.join(existing_keys, list(spec.key), "left_anti")
        )
        self.append(spec, new_df, written=written)
        return among

    def merge(
        self,
        spec: TableSpec,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        match_column: str | None = None,
    ) -> None:
        """Overwrite the partitions that ``batch_df`` touches with ``merge_fn(existing_rows, batch_df)``.

        Pass ``match_column`` if the merge only changes rows that match the batch on that column. Most other rows
        then skip the shuffle.
        """
        if not self.has(spec.name):
            self.append(spec, merge_fn(self.read(spec), batch_df))
            return
        with staged(batch_df) as batch_df:
            if affected_partitions := self._partitions_of(spec, batch_df):
                candidate_ids = [batch_df.select(match_column)] if match_column else []
                self._rewrite(
                    spec,
                    affected_partitions,
                    lambda rows: merge_fn(rows, batch_df),
                    candidate_ids,
                    arranged=False,
                )
        self.set_state(spec.name, loaded=True)

    def update(
        self,
        spec: TableSpec,
        columns: Sequence[str],
        transform: Transform,
        only: Sequence[DataFrame] = (),
    ) -> dict[str, int]:
        """Apply a row-level ``transform`` to ``columns`` and return the number of changed values per column.

        Change detection reads only those columns, and only partitions with changes are rewritten. If the transform
        uses a join, pass the ids of the rows it may change in ``only``, as single-column DataFrames. Most other
        rows are then copied without a shuffle.
        """
        candidates_df = (
            split_by_candidate_ids(self.scan(spec), *only)[0]
            if only
            else self.scan(spec)
        )
        updated_df = transform(candidates_df.withColumn("_before", struct(*columns)))
        is_changed = {
            column: expr(f"{column} IS DISTINCT FROM _before.{column}")
            for column in columns
        }
        counts = _count_per_partition(spec, updated_df, **is_changed)
        affected_partitions = [
            partition
            for partition in counts
            if any(partition[column] for column in columns)
        ]
        if affected_partitions:
            self._rewrite(spec, affected_partitions, transform, only, arranged=True)
        return {
            column: sum(partition[column] for partition in counts) for column in columns
        }

    def delete(
        self,
        spec: TableSpec,
        flag_fn: Callable[[DataFrame, str], DataFrame],
        partitions: Sequence[Row] | None = None,
        only: Sequence[DataFrame] = (),
    ) -> int:
        """Delete the rows for which ``flag_fn(rows, name)`` sets column ``name`` to true, and return their count.

        See ``update`` for ``only``.
        """
        should_delete = col("_doomed").eqNullSafe(True)
        scan_df = (
            self.scan(spec)
            if partitions is None
            else self.scan(spec).where(_partition_filter(spec, partitions))
        )
        candidates_df, *unaffected_dfs = (
            split_by_candidate_ids(scan_df, *only) if only else [scan_df]
        )
        flagged_df = union_all([flag_fn(candidates_df, "_doomed"), *unaffected_dfs])
        counts = _count_per_partition(
            spec, flagged_df, going=should_delete, staying=~should_delete
        )
        if any(partition.going for partition in counts):
            self._note_removal(spec)
        to_rewrite = [
            partition for partition in counts if partition.going and partition.staying
        ]
        if to_rewrite:
            self._rewrite(
                spec,
                to_rewrite,
                lambda rows: flag_fn(rows, "_doomed").where(~should_delete),
                only,
                arranged=False,
            )
        for partition in counts:
            if not partition.staying:
                self._write_empty(spec, self._folder(spec, partition))
        return sum(partition.going for partition in counts)

    def delete_keys(
        self, spec: TableSpec, keys: DataFrame, partitions: Sequence[Row] | None = None
    ) -> int:
        """Delete the rows that match ``keys`` on all of its columns, and return their count. Keys must be distinct."""
        return self.delete(
            spec,
            partial(_flag_matches, keys),
            partitions,
            only=[keys.select(keys.columns[0])],
        )

    def delete_rows(self, spec: TableSpec, rows: DataFrame) -> int:
        """Delete distinct ``rows`` previously read from the table, scanning only their partitions."""
        partitions = self._partitions_of(spec, rows)
        return (
            self.delete_keys(spec, rows.select(*spec.key), partitions)
            if partitions
            else 0
        )

    def _rewrite(
        self,
        spec: TableSpec,
        partitions: Sequence[Row],
        transform: Transform,
        only: Sequence[DataFrame],
        arranged: bool,
    ) -> None:
        rows = self._read_partitions(spec, partitions)
        if not only:
            self._swap_in(spec, transform(rows), arranged)
            return
        candidates_df, unaffected_df = split_by_candidate_ids(rows, *only)
        updated_df = self._with_bucket(
            spec, transform(candidates_df).to(spec.schema)
        ).hint("rebalance", *_partition_columns(spec))
        self._swap_in(
            spec,
            unaffected_df.union(updated_df.select(*unaffected_df.columns)),
            arranged=True,
        )

    def _read_partitions(self, spec: TableSpec, partitions: Sequence[Row]) -> DataFrame:
        return (
            self.scan(spec).where(_partition_filter(spec, partitions)).to(spec.schema)
        )

    def _overwrite(
        self, spec: TableSpec, rows: DataFrame, arranged: bool, **options: str
    ) -> None:
        if not self.is_loaded(spec.name):
            self._write(
                spec,
                rows,
                "overwrite",
                arranged,
                partitionOverwriteMode="static",
                **options,
            )
            return
        self._note_removal(spec)
        if _partition_columns(spec):
            old_files = set(self.scan(spec).inputFiles())
            self._swap_in(spec, rows, arranged, **options)
            stale_folders = {
                unquote(file).rpartition("/")[0]
                for file in old_files.intersection(self.scan(spec).inputFiles())
            }
            run_in_parallel(
                self.spark,
                [partial(self._write_empty, spec, folder) for folder in stale_folders],
            )
        else:
            # Stage first: without partitions to overwrite, Spark truncates the table before computing the rows.
            with staged(rows.to(spec.schema)) as staged_df:
                self._write(spec, staged_df, "overwrite", arranged, **options)

    def _listings(self, spec: TableSpec) -> dict[str, int]:
        """Return a checksum of the file names in each of the table's leaf directories."""
        checksums = Counter()
        for file in self.scan(spec).inputFiles():
            folder, file_name = file.split("/")[-2:]
            checksums[folder] += crc32(file_name.encode())
        return checksums

    def _note_layout(self, spec: TableSpec) -> None:
        self.notes.write(f"layout-{spec.name}", self._listings(spec))

    def _note_removal(self, spec: TableSpec) -> None:
        self.set_state(spec.name, removals=self.state(spec.name).removals + 1)

    def _swap_in(
        self, spec: TableSpec, rows: DataFrame, arranged: bool, **options: str
    ) -> None:
        self._write(
            spec,
            rows,
            "overwrite",
            arranged,
            partitionOverwriteMode="dynamic",
            **options,
        )

    def _write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        mode: str,
        arranged: bool,
        written: Observation | None = None,
        **options: str,
    ) -> None:
        self._before_write()
        partition_columns = _partition_columns(spec)
        self._choose_buckets(spec)
        rows = self._with_bucket(spec, rows.to(spec.schema))
        if partition_columns and not arranged:
            # Rebalancing coalesces small partitions and splits large ones, avoiding small files and skewed tasks.
            rows = rows.hint("rebalance", *partition_columns)
        if written is not None:
            # Observe after all shuffles: Spark only deduplicates metrics from retried tasks in the final stage.
            rows = rows.observe(written, count("*").alias("rows"))
        rows.write.options(**options).parquet(
            self.path(spec.name), mode, partition_columns, compression=COMPRESSION
        )
        self.set_state(spec.name, loaded=True)

    def _write_empty(self, spec: TableSpec, folder: str) -> None:
        """Overwrite one partition with an empty file that has the declared schema."""
        literal_table(self.spark, [], spec.schema).drop(
            *spec.partition_by
        ).write.parquet(folder, "overwrite")

    def _folder(self, spec: TableSpec, partition: Row | None = None) -> str:
        """Return the path of a partition, defaulting to the null partition."""
        values = {
            column: partition and partition[column]
            for column in _partition_columns(spec)
        }
        segments = (
            f"{column}={NULL_PARTITION if value is None else value}"
            for column, value in values.items()
        )
        return "/".join([self.path(spec.name), *segments])

    def _partitions_of(self, spec: TableSpec, rows: DataFrame) -> list[Row]:
        """Collect the distinct partition values of ``rows``, bounded by the number of calendar days or buckets."""
        return (
            self._with_bucket(spec, rows)
            .select(*_required_partition_columns(spec))
            .distinct()
            .collect()
        )

    def _choose_buckets(self, spec: TableSpec) -> None:
        if self._buckets and spec.buckets > 1 and not self.has(spec.name):
            self.set_state(spec.name, buckets=self._buckets)

    def _with_bucket(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        if not spec.buckets:
            return rows
        num_buckets = self.state(spec.name).buckets or spec.buckets
        return rows.withColumn(
            BUCKET, expr(f"int(pmod(xxhash64({spec.key[0]}), {num_buckets}))")
        )


def _partition_columns(spec: TableSpec) -> list[str]:
    return [BUCKET] if spec.buckets else list(spec.partition_by)


def _required_partition_columns(spec: TableSpec) -> list[str]:
    if not _partition_columns(spec):
        raise ValueError(
            f"{spec.name} needs partition columns or buckets to be changed in place"
        )
    return _partition_columns(spec)


def _count_per_partition(
    spec: TableSpec, rows: DataFrame, **conditions: Column
) -> list[Row]:
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return rows.groupBy(*_required_partition_columns(spec)).agg(*counts).collect()


def _partition_filter(spec: TableSpec, partitions: Sequence[Row]) -> Column:
    """Build a filter that prunes a scan to the given partitions."""
    leaf_column = _required_partition_columns(spec)[-1]
    values = [partition[leaf_column] for partition in partitions]
    return col(leaf_column).isin(values) | (isnull(leaf_column) & lit(None in values))


def _folder_filter(spec: TableSpec, folders: Sequence[str]) -> Column:
    """Build a filter that prunes a scan to the leaf partition directories with the given names."""
    if not _partition_columns(spec):
        return lit(True)
    partition_value = coalesce(
        col(_partition_columns(spec)[-1]).cast("string"), lit(NULL_PARTITION)
    )
    return partition_value.isin([folder.partition("=")[2] for folder in folders])


def _flag_matches(keys: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    return rows.join(keys.withColumn(name, lit(True)), keys.columns, "left")
