"""Staged copies of the large extracts, synced using checksums rather than timestamps.

Late-arriving rows, updates and deletes have no change timestamp, so each copy is stored with a checksum tree over its
id ranges. A sync hashes the new source files without shuffling rows, then runs a row-level diff only on ranges whose
checksums changed. New rows are appended, and only partitions with updated or deleted rows are rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod

from starwright.functions.measures import coalesce_zero, row_count
from starwright.jobs.reconcile import mend
from starwright.model.extracts import EXTRACTS
from starwright.model.specs import INT, Field
from starwright.operators.changes import DIFFERENT, MISSING, SURPLUS, diff_tables
from starwright.operators.checksums import Ranges, branch_no, range_checksums, range_no
from starwright.operators.frames import union_with_table_name
from starwright.plans.star import Star
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.checksum_tree import ChecksumTree
from starwright.sources.extracts import Sources, deduplicate_extract
from starwright.sources.scratch import staged
from starwright.sources.warehouse import Warehouse

COPIED_TABLES = ("sale_details", "sale_headers", "shipment_orders", "shipment_details")

# Checksum tree branches map to partitions round-robin, which caps the partition count even for sparse ids.
NUM_PARTITIONS = 4096
PARTITION_FIELD = Field(
    "folder_no", INT, "The folder of the row's branch of id ranges", required=True
)


class StagedCopy:
    """A deduplicated copy of an extract, stored as ``copy_of_<extract>``."""

    def __init__(self, warehouse: Warehouse, table: str) -> None:
        self._warehouse = warehouse
        self._extract = EXTRACTS[table]
        (self._key,) = self._extract.key
        self.spec = self._extract.variant(
            f"copy_of_{table}",
            PARTITION_FIELD,
            has_copies=False,
            partition_by=("folder_no",),
        )

    def rows(self) -> DataFrame:
        return self._warehouse.read(self.spec).drop(PARTITION_FIELD.name)

    def store(self, source_df: DataFrame) -> None:
        """Overwrite the copy with ``source_df`` and store its checksums."""
        self._warehouse.replace(self.spec, self._as_stored(source_df))
        tree = self._tree()
        tree.changed_ranges(
            range_checksums(self._key, source_df.to(self._extract.schema))
        )
        tree.commit()

    def sync(self, source_df: DataFrame) -> DataFrame:
        """Sync the copy with ``source_df`` and return change counts per range, saved as ``changes_to_<extract>``.

        Checksums are committed only after the rows are written, so an interrupted sync is completed by the next one.
        """
        tree = self._tree()
        changed_ranges = tree.changed_ranges(
            range_checksums(self._key, source_df.to(self._extract.schema))
        )
        return self._mend(source_df, tree, changed_ranges)

    def sync_extract(self, sources: Sources) -> DataFrame:
        """Like ``sync``, but read the extract directly and hash only the files added since the last sync."""
        tree, table = self._tree(), self._extract.name
        return self._mend(
            sources.raw(table), tree, tree.changes_in(sources, self._key, table)
        )

    def _mend(
        self, source_df: DataFrame, tree: ChecksumTree, changed_ranges: Ranges
    ) -> DataFrame:
        existing_df = changed_ranges.select(self._warehouse.read(self.spec), self._key)
        expected_df = self._as_stored(changed_ranges.select(source_df, self._key))
        with staged(
            diff_tables(expected_df, existing_df, [self._key], self._extract.columns)
        ) as diff_df:
            report_df = self._warehouse.save(
                f"changes_to_{self._extract.name}",
                self._per_range(diff_df, existing_df),
            )
            mend(self._warehouse, self.spec, diff_df)
        tree.commit(self._basis())
        return report_df

    def _tree(self) -> ChecksumTree:
        return ChecksumTree(self._warehouse, self.spec.name, self._basis())

    def _basis(self) -> object:
        return (
            self._warehouse.has(self.spec.name),
            self._warehouse.state(self.spec.name).generation,
        )

    def _as_stored(self, source_df: DataFrame) -> DataFrame:
        partition_col = pmod(branch_no(self._key), lit(NUM_PARTITIONS))
        return (
            deduplicate_extract(self._extract.name, source_df)
            .withColumn(PARTITION_FIELD.name, partition_col)
            .to(self.spec.schema)
        )

    def _per_range(self, diff_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        change_types = {
            "rows_inserted": MISSING,
            "rows_updated": DIFFERENT,
            "rows_deleted": SURPLUS,
        }
        counts = (
            count_if(col("issue") == change_type).alias(name)
            for name, change_type in change_types.items()
        )
        range_counts_df = existing_df.groupBy(range_no(self._key)).agg(
            row_count("rows_before")
        )
        changes_df = (
            diff_df.groupBy(range_no(self._key))
            .agg(*counts)
            .join(range_counts_df, "range_no", "left")
        )
        return changes_df.withColumn(
            "rows_before", coalesce_zero("rows_before")
        ).selectExpr(
            "range_no",
            "rows_before",
            "rows_before + rows_inserted - rows_deleted AS rows_after",
            *change_types,
        )


def sync_staged_copies(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create or update the staged copies of the sales and shipment extracts.

    Returns one row per changed range of 10,000 ids, with row counts before and after the sync and the number of
    inserts, updates and deletes. The result is empty if the copies are already in sync.
    """
    star = Star(spark, source_dir, settings)
    star.sources.verify(COPIED_TABLES)
    sync_tasks = [
        partial(StagedCopy(star.warehouse, table).sync_extract, star.sources)
        for table in COPIED_TABLES
    ]
    return union_with_table_name(
        dict(zip(COPIED_TABLES, run_in_parallel(spark, sync_tasks)))
    )
