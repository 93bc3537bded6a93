"""Cached per-file statistics. Data files are immutable, so only new ones are scanned, and readers merge the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, expr, lit

from starwright.operators.frames import union_all
from starwright.sources.extracts import Sources
from starwright.sources.side_tables import SideTable
from starwright.sources.warehouse import Warehouse

# Hash only the parent folder name, file name, size and modification time, so ids stay stable when a table is moved.
_FILE_ID = "xxhash64(substring_index(_metadata.file_path, '/', -2), _metadata.file_size, _metadata.file_modification_time)"


def file_id_filter(file_ids: Iterable[int]) -> Column:
    """Return a predicate for rows from the given files. Spark uses it to prune all other files from the scan."""
    return _file_id_in(_FILE_ID, file_ids)


def update_file_stats(
    stats_table: SideTable,
    scan_df: DataFrame,
    location: str,
    compute_stats: Callable[[DataFrame], DataFrame],
    is_final: Column | None = None,
) -> DataFrame:
    """Incrementally update ``stats_table`` for the files at ``location`` and return the statistics.

    ``compute_stats`` receives rows of ``scan_df`` with a ``file_id`` column and aggregates them per ``file_id``.
    A file's statistics are dropped when the file is deleted, and recomputed unless all of them satisfy
    ``is_final``. Nothing is written if the statistics are already up to date.
    """
    file_id_col = expr(_FILE_ID).alias("file_id")
    if stats_table.rows is None:
        return stats_table.save(compute_stats(scan_df.select("*", file_id_col)))
    listed_df = _list_file_ids(scan_df.sparkSession, location).withColumn(
        "listed", lit(True)
    )
    cached_df = stats_table.rows.select(
        "file_id",
        lit(True if is_final is None else is_final.eqNullSafe(True)).alias("final"),
    )
    by_file = union_all([listed_df, cached_df]).groupBy("file_id")
    status_df = by_file.agg(
        bool_or("listed").alias("listed"), bool_and("final").alias("final")
    )
    if not (stale_files := status_df.where("(listed AND final) IS NOT TRUE").collect()):
        return stats_table.rows
    valid_df = stats_table.rows.where(
        ~_file_id_in("file_id", (file.file_id for file in stale_files))
    )
    needs_scan = file_id_filter(file.file_id for file in stale_files if file.listed)
    return stats_table.save(
        valid_df.unionByName(
            compute_stats(scan_df.where(needs_scan).select("*", file_id_col))
        ).hint("rebalance")
    )


def update_extract_stats(
    warehouse: Warehouse,
    name: str,
    sources: Sources,
    table: str,
    compute_stats: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``update_file_stats`` on an extract, caching the result in the warehouse under ``name``.

    Statistics cover whole files, so ``compute_stats`` must group by ``received_at`` to respect the arrival cutoff.
    An extract that isn't Parquet or ORC is treated as a single file and recomputed on every call.
    """
    if not (extract_files := sources.files_of(table)):
        return compute_stats(sources.raw(table).withColumn("file_id", lit(0)))
    scan_df, location = extract_files
    stats_table = SideTable(
        warehouse, f"{name}_in_{table}", [location, scan_df.schema.simpleString()]
    )
    return sources.arrived(
        update_file_stats(stats_table, scan_df, location, compute_stats)
    )


def update_running_totals(
    totals_table: SideTable,
    scan_df: DataFrame,
    location: str,
    key: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum ``amounts`` per ``key`` over the files at ``location``, incrementally adding new files to ``totals_table``.

    Use this for high-cardinality keys, where per-file totals would be as large as the table. The totals are
    committed together with the ids of the processed files, so a failure can't cause double counting. A deleted
    file can't be subtracted, so deleting or rewriting rows triggers a full recompute.
    """
    files_df = _list_file_ids(scan_df.sparkSession, location)
    amount_cols = [amount.alias(name) for name, amount in amounts.items()]
    amounts_df = scan_df.select(key, *amount_cols)

    def select_totals(df: DataFrame) -> DataFrame:
        return df.where("file_id IS NULL").drop("file_id")

    if totals_table.rows is not None:
        listed_files, processed_files = (
            set(df.select("file_id").dropna().collect())
            for df in (files_df, totals_table.rows)
        )
        if processed_files == listed_files:
            return select_totals(totals_table.rows)
        if processed_files < listed_files:
            new_df = scan_df.where(
                file_id_filter(row.file_id for row in listed_files - processed_files)
            )
            amounts_df = select_totals(totals_table.rows).unionByName(
                new_df.select(key, *amount_cols)
            )
    totals_df = amounts_df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    return select_totals(
        totals_table.save(
            totals_df.unionByName(files_df.hint("rebalance"), allowMissingColumns=True)
        )
    )


def _file_id_in(file_id_expr: str, file_ids: Iterable[int]) -> Column:
    in_list = ", ".join(f"{file_id}L" for file_id in file_ids)
    return expr(f"{file_id_expr} IN ({in_list})" if in_list else "false")


def _list_file_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return one ``file_id`` per file. The result is no larger than the file index Spark holds to plan a scan."""
    return spark.read.load(location, "binaryFile", recursiveFileLookup=True).selectExpr(
        f"{_FILE_ID} AS file_id"
    )
