"""Incremental nightly loads whose cost scales with the new data, with a ledger of the dates each run affected.

Each run processes the sale lines and inventory readings received since the previous run, pending rows whose
late-arriving dimension member now exists, and earlier lines of sales with a new header, order or address. It reads all
other tables with range filters on these rows' ids, only appends to the fact tables, and validates only the new files.
Updates to previously loaded rows, such as a shipment's status, are handled by ``refresh_warehouse``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from starwright.functions.columns import any_of
from starwright.functions.dates import timestamp_ntz_literal
from starwright.functions.measures import sum_amounts, coalesce_zero
from starwright.jobs.build import Build
from starwright.jobs.members import add_locations
from starwright.jobs.product_history import upsert_products
from starwright.jobs.validation import WAREHOUSE_CHECKS, FactMeasures, validate
from starwright.model.schema import (
    DIM_PRODUCT,
    FACT_AMOUNT_COLUMNS,
    FACT_DATE_KEYS,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    FACTS,
    PRIMARY_SOURCES,
)
from starwright.model.specs import BIGINT, DATE, INT, MONEY_SUM, TEXT, Field, TableSpec
from starwright.operators.checks import RowCheck
from starwright.operators.frames import conform_to_schema, literal_table, union_all
from starwright.operators.grouping import first_per_key
from starwright.operators.intervals import build_id_range_filter
from starwright.operators.sieve import semi_join_ids, split_by_candidate_ids
from starwright.plans.dimensions import distinct_locations
from starwright.plans.facts import fact_inventory
from starwright.plans.increments import extract_by_arrival
from starwright.plans.shipments import fact_shipments, shipped_orders
from starwright.plans.star import Star
from starwright.plans.waiting import AWAITED_KEYS, awaiting, released
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.control import Watermark, IncrementalRun
from starwright.sources.file_measures import file_id_filter, update_file_stats
from starwright.sources.scratch import materialize, staged
from starwright.sources.side_tables import SideTable

NIGHTLY_LEDGER = TableSpec(
    "nightly_ledger",
    "The rows that the build and each night since have added to each day of each fact.",
    (
        Field("run_no", INT, "Number of the night; 1 for the build", required=True),
        Field("table_name", TEXT, "The fact", required=True),
        Field(
            "fact_date",
            DATE,
            "Day of the sale, the reading or the shipping",
            required=True,
        ),
        Field("rows_inserted", BIGINT, "Rows that the day gained"),
        Field(
            "rows_released",
            BIGINT,
            "Those of them whose sale line or reading an earlier run had seen",
        ),
        Field("rows_failing", BIGINT, "Those of them that fail a check of single rows"),
        Field("amount", MONEY_SUM, "The sum of their total, quantity or cost"),
    ),
    key=("run_no", "table_name", "fact_date"),
    partition_by=("run_no",),
)

# Extracts with no arrival timestamp, mapped to their monotonically increasing id and a fact table containing that id.
LEDGER_EXTRACTS = {
    "sale_headers": ("sale_id", FACT_SALES),
    "shipment_orders": ("shipment_order_id", FACT_SHIPMENTS),
    "shipment_details": ("shipment_detail_id", FACT_SHIPMENTS),
}

# Reasons for including a row in a run, in priority order. If several apply, the first is used.
_RELEASED, _ARRIVED, _SALE_COMPLETED = range(3)
_CHECKPOINT_NAME = "nightly-bookmark"


@dataclass(frozen=True)
class NightlyCheckpoint:
    """High-water marks of the last completed nightly run. Writing the checkpoint commits the run.

    Attributes:
        received: Latest processed arrival timestamp per fact table.
        entered: Highest id seen per extract in ``LEDGER_EXTRACTS``.
    """

    run_no: int
    at: datetime
    received: dict[str, datetime | None]
    entered: dict[str, int | None]

    @classmethod
    def read(cls, star: Star) -> NightlyCheckpoint | None:
        """Return the stored checkpoint, or None if it is missing or a fact table has been fully reloaded since."""
        state = star.warehouse.notes.read(_CHECKPOINT_NAME)
        if state.get("loads") != star.full_loads:
            return None
        received = {
            fact: ts and datetime.fromisoformat(ts)
            for fact, ts in state["received"].items()
        }
        return cls(
            state["run_no"],
            datetime.fromisoformat(state["at"]),
            received,
            state["entered"],
        )

    def write(self, star: Star) -> None:
        timestamps = {
            "at": self.at.isoformat(),
            "received": {
                fact: ts and ts.isoformat() for fact, ts in self.received.items()
            },
        }
        star.warehouse.notes.write(
            _CHECKPOINT_NAME, vars(self) | timestamps | {"loads": star.full_loads}
        )


class NightlyRun:
    """One attempt at the run after a checkpoint. Its ledger entries include rows written by interrupted attempts."""

    def __init__(self, star: Star, checkpoint: NightlyCheckpoint) -> None:
        self._star, self._last = star, checkpoint
        self._next = NightlyCheckpoint(
            checkpoint.run_no + 1,
            star.settings.as_of,
            dict(checkpoint.received),
            dict(checkpoint.entered),
        )

    def load(self) -> None:
        star, run_time = self._star, self._next.at
        star.control.run_anyway(
            DIM_PRODUCT.name, run_time, partial(upsert_products, star)
        )
        lines_df, readings_df = run_in_parallel(
            star.spark, [partial(self._take, fact) for fact in AWAITED_KEYS]
        )
        sale_id_filter = build_id_range_filter(lines_df, "sale_id")
        *entries, _, _ = run_in_parallel(
            star.spark,
            [
                partial(
                    self._add,
                    FACT_SALES,
                    star.sales_facts(lines_df, sale_id_filter),
                    lines_df,
                ),
                partial(
                    self._add,
                    FACT_INVENTORY,
                    fact_inventory(readings_df, star.calendar, star),
                    readings_df,
                ),
                lambda: self._add(
                    FACT_SHIPMENTS, *self._shipments(lines_df, sale_id_filter)
                ),
                partial(self._keep_waiting, FACT_SALES, lines_df, sale_id_filter),
                partial(self._keep_waiting, FACT_INVENTORY, readings_df, None),
            ],
        )
        star.warehouse.merge(
            NIGHTLY_LEDGER,
            _create_ledger_df(star, entries),
            lambda existing_df, new_df: new_df,
        )
        validate(star, FactMeasures(star))
        for fact, fact_entries in zip(FACTS, entries):
            inserted_count = sum(entry.rows_inserted for entry in fact_entries)
            star.control.run_anyway(
                fact.name,
                run_time,
                partial(IncrementalRun.done, rows_inserted=inserted_count),
            )
        self._next.write(star)

    def _take(self, fact: TableSpec) -> DataFrame:
        """Return this run's deduplicated sale lines or readings, with ``seen`` flagging those an earlier run read."""
        star = self._star
        table = PRIMARY_SOURCES[fact.name]
        last_received_at = self._last.received[fact.name]
        watermark = Watermark(
            f"nightly_{table}",
            self._last.run_no,
            last_received_at=last_received_at,
            load_no=sum(star.full_loads),
        )
        file_filter = _build_new_files_filter(star, table, last_received_at)
        increment = extract_by_arrival(
            star.sources,
            table,
            IncrementalRun(watermark, self._next.at),
            star.control,
            file_filter,
        )
        self._next.received[fact.name] = increment.progress.get(
            "last_received_at", last_received_at
        )

        dfs_by_reason = {
            _RELEASED: released(
                star, fact, _get_pending_table(star, fact, self._last.run_no).rows
            ),
            _ARRIVED: increment.rows,
        }
        if fact is FACT_SALES:
            dfs_by_reason[_SALE_COMPLETED] = _filter_by_parent_ids(
                star.sources.raw(table), self._completed_sales(), "sale_id"
            )
        batch_df = union_all(
            df.withColumn("reason", lit(reason)) for reason, df in dfs_by_reason.items()
        )
        return materialize(
            first_per_key(batch_df, fact.key, ["reason"]).withColumn(
                "seen", col("reason") != _ARRIVED
            )
        )

    def _completed_sales(self) -> DataFrame:
        """Return the ids of sales with a new header, order or address, adding new locations to ``dim_location``."""
        star = self._star
        headers_df, orders_df, addresses_df = run_in_parallel(
            star.spark, [partial(self._entered, table) for table in LEDGER_EXTRACTS]
        )
        if (
            self._next.entered["shipment_details"]
            != self._last.entered["shipment_details"]
        ):
            add_locations(star, distinct_locations(addresses_df, batch_no=1))
        new_address_orders_df = _filter_by_parent_ids(
            star.sources["shipment_orders"], addresses_df, "shipment_order_id"
        )
        return materialize(
            union_all(
                df.select("sale_id")
                for df in (headers_df, orders_df, new_address_orders_df)
            ).distinct()
        )

    def _entered(self, table: str) -> DataFrame:
        (key, _), last_id = LEDGER_EXTRACTS[table], self._last.entered[table]
        new_df = self._star.sources.where(
            table, lit(True) if last_id is None else col(key) > last_id
        )
        (self._next.entered[table],) = new_df.agg(
            coalesce(F.max(key), lit(last_id))
        ).first()
        return new_df

    def _shipments(
        self, lines_df: DataFrame, sale_id_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the shipment facts and shipment orders for this run's sale lines."""
        star = self._star
        shipped_df = shipped_orders(star.sources, star.calendar).where(sale_id_filter)
        orders_df = materialize(
            semi_join_ids(shipped_df, lines_df.where(sale_id_filter).select("sale_id"))
        )
        facts_df = fact_shipments(
            orders_df,
            star.sources_near(orders_df) | {"sale_details": lines_df},
            star.calendar,
            star,
        )
        return (
            facts_df.join(lines_df.select("sale_line_id", "seen"), "sale_line_id"),
            orders_df,
        )

    def _add(
        self, fact: TableSpec, facts_df: DataFrame, source_df: DataFrame
    ) -> list[Row]:
        """Append the facts built from ``source_df`` that aren't stored yet, and return this run's ledger entries."""
        star, run_time = self._star, self._next.at
        ids_df = source_df.select(fact.key[0])
        candidates_df, _ = split_by_candidate_ids(
            star.warehouse.read(fact).where(build_id_range_filter(ids_df, fact.key[0])),
            ids_df,
        )
        existing_df = candidates_df.selectExpr(*fact.key, "loaded_at AS stored_at")
        incoming_df = star.like_stored(fact, facts_df).join(
            existing_df, list(fact.key), "left"
        )
        is_new_since_checkpoint = isnull("stored_at") | (
            col("stored_at") > timestamp_ntz_literal(self._last.at)
        )
        with staged(incoming_df.where(is_new_since_checkpoint)) as new_df:
            star.warehouse.append(
                fact,
                conform_to_schema(new_df.where("stored_at IS NULL"), fact, run_time),
            )
            return _build_ledger_entries(star, self._next.run_no, fact, new_df)

    def _keep_waiting(
        self, fact: TableSpec, batch_df: DataFrame, sale_id_filter: Column | None
    ) -> None:
        pending_table = _get_pending_table(self._star, fact, self._last.run_no)
        pending_dfs = [
            pending_table.rows.join(batch_df, list(fact.key), "left_anti"),
            awaiting(self._star, fact, batch_df, sale_id_filter),
        ]
        pending_table.save(
            union_all(pending_dfs).hint("rebalance"),
            basis=[self._star.full_loads, self._next.run_no],
        )


def run_nightly_load(star: Star) -> None:
    """Run the nightly load for the star's as-of time on an existing warehouse, unless that or a later run is done."""
    star.refuse_screened(*FACTS)
    checkpoint = NightlyCheckpoint.read(star) or _initialize_ledger(star)
    if star.settings.as_of > checkpoint.at:
        NightlyRun(star, checkpoint).load()


def get_pending_rows(star: Star, fact: TableSpec) -> DataFrame:
    """Return the sale lines or readings still pending after the last run, each with its missing dimension member."""
    return _get_pending_table(
        star, fact, (NightlyCheckpoint.read(star) or _initialize_ledger(star)).run_no
    ).rows


def run_nightly_loads(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    nights: int = 2,
) -> DataFrame:
    """Run and validate any outstanding loads among the last ``nights`` nights, ending at the latest run time.

    If no warehouse exists, one is first built from the data received up to a day before the first of those nights,
    using the calendar of the as-of time. Returns the ledger.
    """
    star = Star(spark, source_dir, settings).reopened(
        calendar_as_of=settings.calendar_as_of or settings.as_of
    )
    build_time, *run_times = (
        settings.run_times[-1] - timedelta(days) for days in range(nights, -1, -1)
    )
    Build.ensure(star.as_seen_at(build_time))
    for run_time in run_times or [build_time]:
        run_nightly_load(star.as_seen_at(run_time))
    return star.warehouse.read(NIGHTLY_LEDGER)


def _initialize_ledger(star: Star) -> NightlyCheckpoint:
    """Record the existing facts as run 1 and save its pending rows. This is the only step that scans all ids."""
    loaded_at = star.loaded_at

    def initialize_pending_rows(fact: TableSpec) -> datetime | None:
        received_df = star.sources.raw(PRIMARY_SOURCES[fact.name]).where(
            col("received_at") < timestamp_ntz_literal(loaded_at)
        )
        (key,), loaded_keys_df = fact.key, star.warehouse.read(fact).selectExpr(
            *fact.key, "true AS held"
        )
        # Ids already in the fact table collapse into one null-key group, which gives their latest arrival time.
        grouped_arrivals = received_df.join(loaded_keys_df, key, "left").groupBy(
            when(isnull("held"), col(key)).alias(key)
        )
        with staged(
            grouped_arrivals.agg(F.max("received_at").alias("latest"))
        ) as ids_df:
            with staged(
                semi_join_ids(received_df, ids_df.select(key)).dropDuplicates([key])
            ) as missing_df:
                _get_pending_table(star, fact, 1).save(
                    awaiting(star, fact, missing_df).hint("rebalance")
                )
            return ids_df.where(isnull(key)).agg(F.max("latest")).first()[0]

    def build_initial_entries(fact: TableSpec) -> list[Row]:
        return _build_ledger_entries(
            star, 1, fact, star.warehouse.read(fact).withColumn("seen", lit(False))
        )

    watermarks = run_in_parallel(
        star.spark, [partial(initialize_pending_rows, fact) for fact in AWAITED_KEYS]
    )
    entries = run_in_parallel(
        star.spark, [partial(build_initial_entries, fact) for fact in FACTS]
    )
    star.warehouse.replace(NIGHTLY_LEDGER, _create_ledger_df(star, entries))
    max_ids = {
        table: star.warehouse.read(fact).agg(F.max(key)).first()[0]
        for table, (key, fact) in LEDGER_EXTRACTS.items()
    }
    checkpoint = NightlyCheckpoint(
        1,
        loaded_at,
        {fact.name: ts for fact, ts in zip(AWAITED_KEYS, watermarks)},
        max_ids,
    )
    checkpoint.write(star)
    return checkpoint


def _build_ledger_entries(
    star: Star, run_no: int, fact: TableSpec, inserted_df: DataFrame
) -> list[Row]:
    """Aggregate inserted rows into ledger entries, collecting at most one row per calendar date."""
    violations = (
        check.fault()
        for check in WAREHOUSE_CHECKS
        if isinstance(check, RowCheck) and check.table == fact.name
    )
    daily_df = inserted_df.groupBy(star.calendar.day(FACT_DATE_KEYS[fact.name])).agg(
        count("*"),
        count_if("seen"),
        count_if(any_of(violations)),
        coalesce_zero(sum_amounts(FACT_AMOUNT_COLUMNS[fact.name])),
    )
    return (
        daily_df.select(lit(run_no), lit(fact.name), "*")
        .toDF(*NIGHTLY_LEDGER.columns)
        .collect()
    )


def _create_ledger_df(star: Star, entries: list[list[Row]]) -> DataFrame:
    return literal_table(
        star.spark,
        [entry for fact_entries in entries for entry in fact_entries],
        NIGHTLY_LEDGER.schema,
    )


def _build_new_files_filter(
    star: Star, table: str, received_after: datetime | None
) -> Column | None:
    """Build a filter for extract files with rows received after a given time, as Parquet can't skip files by it."""
    if not (file_listing := star.sources.files_of(table)):
        return None

    def get_latest_arrival_per_file(df: DataFrame) -> DataFrame:
        return df.groupBy("file_id").agg(F.max("received_at").alias("latest"))

    file_stats_df = update_file_stats(
        SideTable(star.warehouse, f"arrivals_in_{table}", "latest"),
        *file_listing,
        get_latest_arrival_per_file,
    )
    new_files_df = (
        file_stats_df.where(col("latest") > timestamp_ntz_literal(received_after))
        if received_after
        else file_stats_df
    )
    return file_id_filter(file.file_id for file in new_files_df.collect())


def _filter_by_parent_ids(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    return semi_join_ids(
        df.where(build_id_range_filter(parent_df, key)), parent_df.select(key)
    )


def _get_pending_table(star: Star, fact: TableSpec, run_no: int) -> SideTable:
    return SideTable(
        star.warehouse,
        f"waiting_overnight_for_{fact.name}",
        [star.full_loads, run_no],
        or_earlier=True,
    )
