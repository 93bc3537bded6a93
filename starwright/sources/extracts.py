"""Batch and streaming readers that load source extracts with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starwright.functions.dates import timestamp_ntz_literal
from starwright.model.extracts import SOURCE_TABLES
from starwright.session import run_in_parallel
from starwright.sources.folders import resolve_hadoop_path
from starwright.sources.lenient import (
    RAW_RECORD,
    SOURCE_FILE,
    TEXT_FORMATS,
    read_records,
    is_widening_cast,
)
from starwright.sources.notes import MetadataStore
from starwright.sources.scratch import materialize

# Reader options per format. A CSV header must match the declared columns, and null is encoded as \N to
# distinguish it from an empty string.
FORMAT_OPTIONS = {
    "table": {},
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
    },
}
TYPED_FORMATS = ("parquet", "orc", "table")

VERIFIED_FILES = "verified-files"
# A file can become visible well after its modification time, so files from the last hour are revalidated.
CLOCK_SKEW_SECONDS = 3600


class SchemaMismatch(ValueError):
    """Raised when an extract is missing a declared column or stores it with a different type."""


class Sources:
    """Reads the extracts in a folder, each a file or a folder of files named ``<table>.<format>``.

    With the ``table`` format, ``folder`` is instead a namespace in a Spark catalog, such as a metastore
    database or a JDBC catalog over the order database itself.

    A table's files are listed once, so every read within a job sees the same snapshot. ``received_before``
    filters out rows that arrived at or after that time. ``metadata_store`` tracks which files have been validated.

    ``widen_types`` allows a column to be stored with a narrower numeric type. If ``quarantine`` is set, malformed
    records in a text extract don't fail the job; they are passed to that callback along with a table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        received_before: datetime | None = None,
        metadata_store: MetadataStore | None = None,
        widen_types: bool = False,
        quarantine: Callable[[str, DataFrame], object] | None = None,
    ) -> None:
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"unknown source format {file_format!r}; use {', '.join(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._format = file_format
        self._options = FORMAT_OPTIONS[file_format]
        self.received_before = received_before
        self.streamed: set[str] = set()
        self._notes = metadata_store
        self._widen_types = widen_types
        self._quarantine = quarantine if file_format in TEXT_FORMATS else None
        self._verifying = Lock()
        self._opening = {table: Lock() for table in SOURCE_TABLES}
        self._opened: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def __getitem__(self, table: str) -> DataFrame:
        return deduplicate_extract(table, self.raw(table))

    def where(self, table: str, condition: Column | str) -> DataFrame:
        """Return the deduplicated rows matching ``condition``, which is pushed down to the scan."""
        return deduplicate_extract(table, self.raw(table).where(condition))

    def raw(self, table: str) -> DataFrame:
        """Return the raw rows, including redelivered duplicates. Raises if a declared column is missing."""
        spec = SOURCE_TABLES[table]
        with self._opening[table]:
            if table not in self._opened:
                if self._format != "parquet":
                    _raise_on_schema_mismatch(self._mismatches(table))
                df = (
                    self._readable(table)
                    if self._quarantine
                    else self._open(table, spec.schema)
                )
                if self._format == "parquet":
                    _raise_on_schema_mismatch(
                        error
                        for file in df.inputFiles()[:1]
                        for error in self._inspect(table, file)[0]
                    )
                self._opened[table] = df
        return self.arrived(self._opened[table])

    def arrived(self, df: DataFrame) -> DataFrame:
        """Filter to rows received before ``received_before``, if it is set and ``df`` has a ``received_at`` column."""
        if self.received_before and "received_at" in df.columns:
            return df.where(
                col("received_at") < timestamp_ntz_literal(self.received_before)
            )
        return df

    def files_of(self, table: str) -> tuple[DataFrame, str] | None:
        """Return an unfiltered scan of a Parquet or ORC extract and its location, or None for other formats."""
        if self._format not in ("parquet", "orc"):
            return None
        self.raw(table)
        return self._opened[table], self._location(table)

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, including redelivered duplicates."""
        self.verify([table])
        self.streamed.add(table)
        schema = SOURCE_TABLES[table].schema
        reader = self._stream_reader(max_files_per_batch)
        if self._format == "table":
            return (
                reader.table(f"{self.folder}.{table}").select(*schema.names).to(schema)
            )
        return reader.load(self._pattern(table), self._format, schema)

    def stream_records(
        self, table: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files through ``read_records``, recursively and regardless of file age."""
        if self._format == "table":
            raise ValueError("only files have records to land")
        if self._format in TYPED_FORMATS:
            self.verify([table])
        reader = self._stream_reader(max_files_per_batch).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return read_records(
            reader, self._pattern(table), self._format, SOURCE_TABLES[table].schema
        )

    def verify(self, tables: Iterable[str] | None = None) -> None:
        """Validate each file of ``tables`` (default: all tables read so far), raising ``SchemaMismatch``.

        Spark would otherwise read a missing column as nulls, and a load would then silently drop those rows.
        """
        with self._verifying:
            pending_tables = sorted(
                set(self._opened.copy() if tables is None else tables) - self._verified
            )
            if not pending_tables:
                return
            verified_until = self._notes.read(VERIFIED_FILES) if self._notes else {}
            results = run_in_parallel(
                self.spark,
                [
                    partial(self._verify_files, table, verified_until)
                    for table in pending_tables
                ],
            )
            _raise_on_schema_mismatch(error for errors in results for error in errors)
            self._verified.update(pending_tables)
            if self._notes:
                self._notes.write(VERIFIED_FILES, verified_until)

    def _verify_files(self, table: str, verified_until: dict[str, int]) -> list[str]:
        """Return schema mismatches in files modified since the table's ``verified_until`` time, and advance it."""
        if (errors := self._mismatches(table)) or self._format not in (
            "parquet",
            "orc",
        ):
            return errors
        location, df = self._location(table), self.raw(table)
        if location in verified_until:
            modified_after = datetime.fromtimestamp(
                max(verified_until[location] - CLOCK_SKEW_SECONDS, 0), UTC
            )
            df = self._open(
                table,
                df.schema,
                modifiedAfter=f"{modified_after:%Y-%m-%dT%H:%M:%S}",
                timeZone="UTC",
            )
        results = run_in_parallel(
            self.spark,
            [partial(self._inspect, table, file) for file in df.inputFiles()],
        )
        if results:
            verified_until[location] = max(modified_at for _, modified_at in results)
        return [error for errors, _ in results for error in errors]

    def _inspect(self, table: str, uri: str) -> tuple[list[str], int]:
        """Return a file's schema mismatches and mtime in seconds. A valid Parquet file needs no Spark job."""
        file = unquote(uri)
        file_system, path = resolve_hadoop_path(self.spark, file)
        status = file_system.getFileStatus(path)
        has_all_columns = False
        if self._format == "parquet":
            parquet = getattr(self.spark._jvm, "org.apache.parquet.hadoop")
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, file_system.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                file_schema = reader.getFileMetaData().getSchema()
            has_all_columns = all(
                f"/{name}=" in file or file_schema.containsField(name)
                for name in SOURCE_TABLES[table].columns
            )
        return (
            [] if has_all_columns else self._mismatches(table, file)
        ), status.getModificationTime() // 1000

    def _mismatches(self, table: str, file: str | None = None) -> list[str]:
        if self._format == "json":
            # JSON has no header to validate, and an omitted field means null. Malformed values fail the read.
            return []
        actual_types = {
            field.name: field.dataType for field in self._open(table, file=file).schema
        }
        errors = []
        for field in SOURCE_TABLES[table].fields:
            if (actual_type := actual_types.get(field.name)) is None:
                errors.append(f"{table}.{field.name} is missing")
            elif self._format in TYPED_FORMATS and actual_type != field.type:
                if not (
                    self._widen_types and is_widening_cast(actual_type, field.type)
                ):
                    errors.append(
                        f"{table}.{field.name} is {actual_type.simpleString()}, not {field.type.simpleString()}"
                    )
        return errors

    def _readable(self, table: str) -> DataFrame:
        """Quarantine malformed records and return the rest, fully parsed once so every read excludes the same ones."""
        reader = self.spark.read.options(**self._options)
        schema = SOURCE_TABLES[table].schema
        records_df = materialize(
            read_records(reader, self._location(table), self._format, schema)
        )
        self._quarantine(
            f"unreadable_{table}",
            records_df.where(isnotnull(RAW_RECORD)).select(RAW_RECORD, SOURCE_FILE),
        )
        return records_df.where(isnull(RAW_RECORD)).to(schema)

    def _stream_reader(self, max_files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream.options(**self._options)
        return (
            reader.option("maxFilesPerTrigger", max_files_per_batch)
            if max_files_per_batch
            else reader
        )

    def _pattern(self, table: str) -> str:
        """Return a glob that also matches a single file, since a stream treats a plain path as a folder."""
        return f"{self.folder}/{{{table}.{self._format}}}"

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.{self._format}"

    def _open(
        self,
        table: str,
        schema: StructType | None = None,
        file: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Read the table, or a single ``file`` of it, with ``schema`` if given and its stored schema otherwise."""
        if self._format != "table":
            return self.spark.read.load(
                file or self._location(table),
                self._format,
                schema,
                **self._options,
                **options,
            )
        df = self.spark.table(f"{self.folder}.{table}")
        return df.select(*schema.names).to(schema) if schema else df


def deduplicate_extract(table: str, df: DataFrame) -> DataFrame:
    """Deduplicate an extract on its key. Comparing only the key preserves column pruning."""
    spec = SOURCE_TABLES[table]
    return df.dropDuplicates(list(spec.key)) if spec.has_copies else df


def _raise_on_schema_mismatch(errors: Iterable[str]) -> None:
    if message := "; ".join(dict.fromkeys(errors)):
        raise SchemaMismatch(message)
