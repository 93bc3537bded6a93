"""Entry point for all jobs, giving access to the sources, the warehouse and the star schema tables by name."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import Calendar
from starwright.functions.measures import sales_aggregates
from starwright.model.schema import (
    CUSTOMER_MERGES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIMENSIONS,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    FACTS,
    PRIMARY_SOURCES,
    STAR_TABLES,
)
from starwright.model.specs import TableSpec
from starwright.operators.duplicates import move_to_survivors
from starwright.operators.frames import TableProvider, conform_to_schema
from starwright.operators.intervals import build_id_range_filter
from starwright.operators.sieve import split_by_candidate_ids
from starwright.plans import dimensions, facts, shipments
from starwright.plans.cleansing import clean_durations, cleansed, uncleansed
from starwright.session import MAX_OPEN_FILES, run_in_parallel, configure_session
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.control import LoadControl
from starwright.sources.extracts import Sources
from starwright.sources.scratch import make_scratch_folder
from starwright.sources.warehouse import Warehouse

# Source rows needed to justify a separate write task. Lower for orders, as each fans out to many fact rows.
TASK_ROWS, TASK_ORDERS = 100_000, 10_000


def coalesce_for_write(
    spec: TableSpec, df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Coalesce a table's new rows so that they can be written without a shuffle.

    Each task writes a file to every partition it has rows for, so a small ``source_df`` gets few tasks.
    """
    num_tasks = ceil(
        source_df.count() / (TASK_ORDERS if spec is FACT_SHIPMENTS else TASK_ROWS)
    )
    return df.coalesce(max(num_tasks, 1))


class ScreenedTableError(RuntimeError):
    """Raised when a job tries to add unvalidated rows to a screened (constraint-validated) table."""


class Star:
    """Access to the star schema tables by name, such as ``star["fact_sales"]``.

    A lookup returns the stored table if it is loaded, and otherwise its query plan over the sources. Either
    way it has the original source values, or cleansed ones if ``settings.cleansed`` is set. Reports therefore
    return the same results on a built warehouse as on the extracts, and fact loads resolve their foreign keys
    against stored dimensions where available.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        received_before: datetime | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        self.settings = replace(
            settings, warehouse_dir=settings.warehouse_dir or make_scratch_folder(spark)
        )
        # No rows are written, and so no watermark or checkpoint advances, until the extracts read are verified.
        self.warehouse = Warehouse(
            spark,
            self.settings.warehouse_dir,
            settings.buckets,
            lambda: self.sources.verify(),
        )
        self.sources = Sources(
            spark,
            source_dir,
            settings.source_format,
            received_before,
            self.warehouse.notes,
            widen_types=settings.widen_types,
            quarantine=self.warehouse.save if settings.quarantine_unreadable else None,
        )
        self.control = LoadControl(self.warehouse)

    def __getitem__(self, table: str) -> DataFrame:
        return (cleansed if self.settings.cleansed else uncleansed)(
            STAR_TABLES[table], self.stored(table)
        )

    def stored(self, table: str) -> DataFrame:
        """Return a table exactly as stored in the warehouse, or its query plan if it isn't loaded."""
        spec = STAR_TABLES[table]
        return (
            self.warehouse.read(spec)
            if self.warehouse.is_loaded(table)
            else self.plan(spec)
        )

    def held(self, spec: TableSpec) -> DataFrame:
        """Return a table's existing rows, which a load can skip."""
        return self.warehouse.read(spec)

    def like_stored(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Cleanse unvalidated rows if their target table is cleansed. Raise if that table is screened."""
        self.refuse_screened(spec)
        return cleansed(spec, df) if self.warehouse.state(spec.name).cleansed else df

    def refuse_screened(self, *specs: TableSpec) -> None:
        """Raise ``ScreenedTableError`` if any of the tables is restricted to rows that satisfy its constraints."""
        for spec in specs:
            if self.warehouse.state(spec.name).screened:
                raise ScreenedTableError(
                    f"{spec.name} is screened: refresh the warehouse, or load the table in full"
                )

    @cached_property
    def calendar(self) -> Calendar:
        """The stored calendar that existing date keys refer to, falling back to the one from the settings."""
        if self.warehouse.is_loaded(DIM_DATE.name):
            first_day, last_day = (
                self.warehouse.read(DIM_DATE).agg(F.min("date"), F.max("date")).first()
            )
            if first_day:
                return Calendar(first_day, last_day)
        return self.settings.calendar

    @property
    def loaded_at(self) -> datetime:
        """The time of the last full load of the sales fact, falling back to the as-of time."""
        loaded_at = self.warehouse.state(FACT_SALES.name).loaded_at
        return datetime.fromisoformat(loaded_at) if loaded_at else self.settings.as_of

    @property
    def full_loads(self) -> list[int]:
        """The number of full loads of each fact table. Job state recorded for an earlier load is stale."""
        return [self.warehouse.state(fact.name).load_no for fact in FACTS]

    def as_seen_at(self, run_time: datetime) -> Star:
        """Return a ``Star`` as of ``run_time``. Runs before the last run time only see data received before them."""
        received_before = run_time if run_time < self.settings.run_times[-1] else None
        return Star(
            self.spark,
            self.sources.folder,
            replace(self.settings, as_of=run_time),
            received_before,
        )

    def reopened(self, **overrides: object) -> Star:
        """Return a ``Star`` on the same sources and warehouse, with fresh file listings and any settings ``overrides``."""
        return Star(
            self.spark,
            self.sources.folder,
            replace(self.settings, **overrides),
            self.sources.received_before,
        )

    def plan(self, spec: TableSpec) -> DataFrame:
        """Build a table's query plan over the sources, without cleansing, defaults or audit columns."""
        sources = self.sources
        match spec.name:
            case "dim_date":
                return dimensions.dim_date(self.spark, self.settings.calendar)
            case "dim_shipment_status":
                return dimensions.dim_shipment_status(self.spark).coalesce(1)
            case "dim_location":
                return dimensions.dim_location(
                    sources["shipment_details"], sources["routes"]
                )
            case "fact_sales":
                return facts.fact_sales(
                    sources["sale_details"], self.headers(), self.calendar, self
                )
            case "fact_inventory":
                return facts.fact_inventory(
                    sources["stock_readings"], self.calendar, self
                )
            case "fact_shipments":
                # Rebalance, or with only broadcast joins a single task would handle the whole fan-out of an orders file.
                orders = shipments.shipped_orders(sources, self.calendar).hint(
                    "rebalance", "shipment_order_id"
                )
                return self.shipment_facts(orders)
            case table:
                return dimensions.build_entity_dimension(
                    sources[PRIMARY_SOURCES[table]], table.removeprefix("dim_")
                )

    def load_plan(self, spec: TableSpec) -> DataFrame:
        """Return the same rows as ``plan``, optimized to minimize shuffling when all rows and columns are read."""
        if spec is FACT_SALES:
            return facts.build_full_fact_sales(
                self.sources.raw("sale_details"), self.headers(), self.calendar, self
            )
        if spec is FACT_INVENTORY:
            return facts.build_full_fact_inventory(
                self.sources.raw("stock_readings"), self.calendar, self
            )
        return self.plan(spec)

    def headers(self, sale_range: Column | None = None) -> DataFrame:
        """Return the sale headers, optionally within a range, with merged customers remapped to their surviving IDs."""
        headers = (
            self.sources["sale_headers"]
            if sale_range is None
            else self.sources.where("sale_headers", sale_range)
        )
        if self.warehouse.state(DIM_CUSTOMER.name).merged:
            return move_to_survivors(
                headers, self.warehouse.read(CUSTOMER_MERGES), "customer_id"
            )
        return headers

    def sales_facts(
        self, lines: DataFrame, sale_range: Column | None, *attributes: DataFrame
    ) -> DataFrame:
        """Build the sales facts for a batch of deduplicated sale lines. For ``attributes``, see ``sales_with``.

        Only headers in ``sale_range`` are read, and foreign keys are checked only for those in the batch.
        """
        return facts.fact_sales(
            lines, self.headers_of(lines, sale_range), self.calendar, self, attributes
        )

    def headers_of(self, lines: DataFrame, sale_range: Column | None) -> DataFrame:
        """Return the headers for ``lines``. If the lines are stored, Spark's runtime Bloom filter prunes a large scan."""
        sale_ids = (lines if sale_range is None else lines.where(sale_range)).select(
            "sale_id"
        )
        return self.headers(sale_range).join(sale_ids, "sale_id", "left_semi")

    def headers_near(self, lines: DataFrame, sale_range: Column | None) -> DataFrame:
        """Return the headers for stored lines or orders without a shuffle. May include a few false positives."""
        return split_by_candidate_ids(
            self.headers(sale_range), lines.select("sale_id")
        )[0]

    def missing_facts(self, spec: TableSpec) -> DataFrame:
        """Return the sales or inventory facts that a full load would add to the stored table, however late they arrived.

        Only the key columns of the stored table are read, and only unmatched source rows go through further joins.
        """
        source_table = PRIMARY_SOURCES[spec.name]
        key_columns = list(spec.key)
        missing_rows = (
            self.sources.raw(source_table)
            .join(self.warehouse.read(spec), key_columns, "left_anti")
            .dropDuplicates(key_columns)
        )
        return (
            self.sales_facts(missing_rows, None)
            if spec is FACT_SALES
            else facts.fact_inventory(missing_rows, self.calendar, self)
        )

    def sales_with(self, *attributes: DataFrame) -> DataFrame:
        """Join the sales fact to ``attributes``, each with one row per dimension member and the join key first."""
        if not self.warehouse.is_loaded(FACT_SALES.name):
            return facts.fact_sales(
                self.sources["sale_details"],
                self.headers(),
                self.calendar,
                self,
                attributes,
            )
        return reduce(
            lambda sales, lookup: sales.join(lookup, lookup.columns[0]),
            attributes,
            self[FACT_SALES.name],
        )

    def product_sales(self, *periods: Column) -> DataFrame:
        """Aggregate ``line_count``, ``units`` and ``revenue`` by product and any ``periods``."""
        if self.warehouse.is_loaded(FACT_SALES.name):
            return (
                self[FACT_SALES.name]
                .groupBy("product_id", *periods)
                .agg(*sales_aggregates())
            )
        return facts.product_sales(
            self.sources["sale_details"], self.headers(), self.calendar, self, periods
        )

    def superset(self, table: str) -> DataFrame:
        """Return a superset of a table's rows that needs no joins: the stored table if loaded, else its raw extract."""
        return (
            self[table]
            if self.warehouse.is_loaded(table)
            else self.sources.raw(PRIMARY_SOURCES[table])
        )

    def shipment_sources(self) -> dict[str, DataFrame]:
        """Return the source extracts for the shipment fact. Sale lines are not yet deduplicated."""
        tables = ("shipment_orders", "shipment_details", "sale_details", "routes")
        return {
            "sale_headers": self.headers(),
            **{table: self.sources.raw(table) for table in tables},
        }

    def sources_near(self, orders: DataFrame) -> dict[str, DataFrame]:
        """Return the shipment sources, pruned to ranges around the order and sale IDs of the stored ``orders``."""
        order_range, sale_range = (
            build_id_range_filter(orders, column)
            for column in ("shipment_order_id", "sale_id")
        )
        order_ids = orders.select("shipment_order_id")
        sale_ids = orders.select("sale_id")
        return {
            "sale_headers": self.headers_near(orders, sale_range),
            "sale_details": split_by_candidate_ids(
                self.sources.raw("sale_details").where(sale_range), sale_ids
            )[0],
            "shipment_details": split_by_candidate_ids(
                self.sources.where("shipment_details", order_range), order_ids
            )[0],
            "routes": self.sources["routes"],
        }

    def shipment_facts(self, orders: DataFrame) -> DataFrame:
        """Build the fact rows for the given shipped orders from the sources."""
        return shipments.fact_shipments(
            orders, self.shipment_sources(), self.calendar, self
        )

    def shipment_counts(
        self, orders: DataFrame, sources: TableProvider | None = None
    ) -> DataFrame:
        """Count the ``shipment_facts`` rows per shipped order and route without materializing them."""
        sources = sources or self.shipment_sources()
        if self.warehouse.is_loaded(DIM_LOCATION.name):
            city_stats = dimensions.count_locations_per_city(self[DIM_LOCATION.name])
        else:
            city_stats = dimensions.count_source_locations_per_city(
                sources["shipment_details"], sources["routes"]
            )
        return shipments.count_fact_rows(
            orders, sources, self.calendar, self, city_stats
        )

    def shipments_by_order(self) -> DataFrame:
        """Return the shipment fact at order grain, with each order's row count as ``fact_rows``."""
        if self.warehouse.is_loaded(FACT_SHIPMENTS.name):
            return shipments.collapse_shipments(self[FACT_SHIPMENTS.name])
        orders = shipments.build_order_level_shipments(
            self.shipment_sources(), self.calendar, self
        )
        return clean_durations(orders) if self.settings.cleansed else orders

    def store(
        self,
        spec: TableSpec,
        df: DataFrame,
        cleanse: bool = False,
        clustered: bool = False,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df``, stamped with the as-of time, and return the stored rows."""
        as_of = self.settings.as_of
        df = conform_to_schema(cleansed(spec, df) if cleanse else df, spec, as_of)
        return self.warehouse.replace(spec, df, clustered, cleanse, as_of, arranged)

    def load(self, spec: TableSpec, cleanse: bool = False) -> DataFrame:
        """Overwrite a table with a full load from the sources and return it with uncleansed values."""
        df = self.load_plan(spec)
        arranged = (
            spec in FACTS or 1 < self.warehouse.bucket_count(spec) <= MAX_OPEN_FILES
        )
        if arranged:
            df = coalesce_for_write(
                spec, df, self.sources.raw(PRIMARY_SOURCES[spec.name])
            )
        stored = self.store(spec, df, cleanse, arranged=arranged)
        if spec is DIM_DATE:
            self.calendar = self.settings.calendar
        return uncleansed(spec, stored)

    def load_all(self, specs: Iterable[TableSpec], cleanse: bool = False) -> None:
        """Load the dimensions in ``specs`` in parallel, then the facts."""
        requested_specs = set(specs)
        for stage in (DIMENSIONS, FACTS):
            run_in_parallel(
                self.spark,
                [
                    partial(self.load, spec, cleanse)
                    for spec in stage
                    if spec in requested_specs
                ],
            )

    def load_missing(self, specs: Iterable[TableSpec], cleanse: bool = False) -> None:
        """Load any tables in ``specs`` that aren't stored yet, for jobs that require stored tables."""
        self.load_all(
            [spec for spec in specs if not self.warehouse.is_loaded(spec.name)], cleanse
        )

    def pinned(self) -> Star:
        """Ensure the date dimension is stored, so that date keys are stable across runs, and return ``self``."""
        self.load_missing([DIM_DATE])
        return self

    def built(self) -> Star:
        """Ensure all tables are stored and return ``self``. Missing tables are loaded cleansed, as in a build."""
        self.load_missing(STAR_TABLES.values(), cleanse=True)
        return self

    def register_views(self) -> None:
        """Register each star table, with its values as stored, as a temporary view of the same name for ``spark.sql``."""
        for table, spec in STAR_TABLES.items():
            conform_to_schema(
                self.stored(table), spec, self.settings.as_of
            ).createOrReplaceTempView(table)
