"""The load-control table, which tracks the incremental load watermark of each warehouse table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from starwright.functions.columns import ColumnOrName, as_column
from starwright.functions.dates import timestamp_ntz_literal
from starwright.model.specs import BIGINT, INT, TEXT, TIMESTAMP, Field, TableSpec
from starwright.operators.frames import literal_table
from starwright.operators.grouping import last_per_key
from starwright.session import run_in_parallel
from starwright.sources.warehouse import Warehouse

LOAD_CONTROL = TableSpec(
    "load_control",
    "One row per table and finished run. A table's row with the highest run number is its mark.",
    (
        Field("table_name", TEXT, "The table loaded", required=True, max_length=100),
        Field(
            "run_no",
            INT,
            "Number of the run; 0 for the row that a full load leaves",
            required=True,
        ),
        Field("last_load_at", TIMESTAMP, "Time of the run"),
        Field("last_id", BIGINT, "Highest source id seen, for tables loaded by id"),
        Field(
            "last_received_at",
            TIMESTAMP,
            "Latest extract seen, for tables loaded by arrival",
        ),
        Field("rows_inserted", BIGINT, "Rows that the run added", default=0),
        Field("rows_updated", BIGINT, "Rows that the run changed", default=0),
        Field(
            "load_no",
            INT,
            "The table's full load that the run continued from",
            default=0,
        ),
    ),
    key=("table_name", "run_no"),
)

TRACKED_ROWS = TableSpec(
    "noted_rows",
    "Source rows that a run must be able to recognize again, which its mark alone wouldn't let it.",
    (
        *LOAD_CONTROL.pick("table_name", "load_no", "run_no"),
        Field("reason", TEXT, "Why the run noted the row", required=True),
        Field("row_id", BIGINT, "Id of the row in its extract", required=True),
    ),
    key=("table_name", "load_no", "run_no", "reason", "row_id"),
)

# Tables whose control row is initialized by a full load.
CONTROLLED_TABLES = (
    "dim_product",
    "dim_customer",
    "fact_sales",
    "fact_inventory",
    "fact_shipments",
)


@dataclass(frozen=True)
class Watermark:
    """A row of the load-control table. ``last_load_at`` is None if the table has never been loaded."""

    table_name: str
    run_no: int = 0
    last_load_at: datetime | None = None
    last_id: int | None = None
    last_received_at: datetime | None = None
    rows_inserted: int = 0
    rows_updated: int = 0
    load_no: int = 0


@dataclass(frozen=True)
class IncrementalRun:
    """An incremental run of one table, from the watermark ``mark`` up to but excluding ``cutoff``.

    Unless ``first_attempt`` is set, an earlier attempt may already have written some of the run's rows.
    """

    mark: Watermark
    at: datetime
    cutoff: datetime | None = None
    first_attempt: bool = False

    @property
    def number(self) -> int:
        return self.mark.run_no + 1

    def sees(self, timestamp_col: ColumnOrName = "received_at") -> Column:
        return (
            as_column(timestamp_col) < timestamp_ntz_literal(self.cutoff)
            if self.cutoff
            else lit(True)
        )

    def done(
        self, rows_inserted: int, rows_updated: int = 0, **offsets: object
    ) -> Watermark:
        """Return the watermark after this run. ``offsets`` advances ``last_id`` or ``last_received_at``."""
        counts = {"rows_inserted": rows_inserted, "rows_updated": rows_updated}
        return replace(
            self.mark, run_no=self.number, last_load_at=self.at, **counts, **offsets
        )


class LoadControl:
    """Reads and advances watermarks. The control table is append-only, so it doubles as the run history."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._writing = Lock()

    def log(self, table: str) -> DataFrame:
        """Return a table's run history since its last full load."""
        is_current_load = (
            coalesce("load_no", lit(0)) == self._warehouse.state(table).load_no
        )
        return self._warehouse.read(LOAD_CONTROL).where(
            (col("table_name") == table) & is_current_load
        )

    def current(self) -> DataFrame:
        """Return the latest watermark of each table."""
        return last_per_key(
            self._warehouse.read(LOAD_CONTROL), ["table_name"], ["run_no"]
        )

    def mark(self, table: str) -> Watermark:
        """Return the next run's starting watermark. A full load overwrites the table, invalidating earlier ones."""
        state = self._warehouse.state(table)
        runs_df = self._warehouse.read(LOAD_CONTROL).where(col("table_name") == table)
        latest_run = runs_df.fillna(0, "load_no").orderBy(desc("run_no")).first()
        if latest_run is None:
            return Watermark(table, load_no=state.load_no)
        if latest_run.load_no == state.load_no:
            return Watermark(**latest_run.asDict())
        loaded_at = state.loaded_at and datetime.fromisoformat(state.loaded_at)
        return Watermark(table, latest_run.run_no, loaded_at, load_no=state.load_no)

    def initialize(self, tables: Iterable[str], loaded_at: datetime) -> None:
        """Record a full load for each of ``tables`` that has no control row yet."""
        initialized_tables = {row.table_name for row in self.current().collect()}
        states = {
            table: self._warehouse.state(table)
            for table in tables
            if table not in initialized_tables
        }
        self._record(
            [
                Watermark(table, last_load_at=loaded_at, load_no=state.load_no)
                for table, state in states.items()
            ]
        )

    def catch_up(
        self,
        table: str,
        run_times: Sequence[datetime],
        load: Callable[[IncrementalRun], Watermark],
    ) -> None:
        """Call ``load`` for each run time after the table's watermark. The last run has no cutoff.

        The watermark advances only after ``load`` has written its data. A failure in between causes the run
        to be retried, so ``load`` must be idempotent.
        """
        for run_at in run_times:
            watermark = self.mark(table)
            if watermark.last_load_at is None or run_at > watermark.last_load_at:
                self._record(
                    [
                        load(
                            self._begin(
                                watermark,
                                run_at,
                                cutoff=None if run_at == run_times[-1] else run_at,
                            )
                        )
                    ]
                )

    def run_cycle(
        self,
        loaders: Mapping[str, Callable[[IncrementalRun], Watermark]],
        run_at: datetime,
    ) -> DataFrame:
        """Run one incremental load per table in parallel, then return every table's watermark and row counts."""
        run_in_parallel(
            self._warehouse.spark,
            [
                partial(self.catch_up, table, [run_at], load)
                for table, load in loaders.items()
            ],
        )
        return self.current().drop("run_no", "last_received_at", "load_no")

    def run_anyway(
        self, table: str, run_at: datetime, load: Callable[[IncrementalRun], Watermark]
    ) -> None:
        """Force a run even if another job has advanced the watermark to ``run_at``. The watermark never regresses."""
        watermark = self.mark(table)
        new_watermark = load(self._begin(watermark, run_at))
        if watermark.last_load_at is None or run_at > watermark.last_load_at:
            self._record([new_watermark])

    def note_rows(self, run: IncrementalRun, reason: str, ids_df: DataFrame) -> None:
        """Track distinct source ids for a run. This is idempotent."""
        key_prefix = (run.mark.table_name, run.mark.load_no, run.number, reason)
        tracked_df = ids_df.select(*map(lit, key_prefix), "*").toDF(
            *TRACKED_ROWS.columns
        )
        with self._writing:
            self._warehouse.append_new(
                TRACKED_ROWS, tracked_df, col("run_no") == run.number
            )

    def noted_rows(self, run: IncrementalRun, reason: str) -> DataFrame:
        """Return the ``row_id`` and ``run_no`` of rows tracked for the run's table since its last full load."""
        is_same_load = (col("table_name") == run.mark.table_name) & (
            col("load_no") == run.mark.load_no
        )
        return (
            self._warehouse.read(TRACKED_ROWS)
            .where(is_same_load & (col("reason") == reason))
            .select("row_id", "run_no")
        )

    def _begin(
        self, watermark: Watermark, run_at: datetime, cutoff: datetime | None = None
    ) -> IncrementalRun:
        metadata_store = self._warehouse.notes
        entry_name = f"latest-attempt-{watermark.table_name}"
        last_attempt = metadata_store.read(entry_name)
        is_first_attempt = (
            last_attempt.get("load_no") != watermark.load_no
            or datetime.fromisoformat(last_attempt["at"]) < run_at
        )
        if is_first_attempt:
            metadata_store.write(
                entry_name, {"load_no": watermark.load_no, "at": run_at.isoformat()}
            )
        return IncrementalRun(watermark, run_at, cutoff, is_first_attempt)

    def _record(self, watermarks: Sequence[Watermark]) -> None:
        if watermarks:
            watermarks_df = literal_table(
                self._warehouse.spark, map(astuple, watermarks), LOAD_CONTROL.schema
            )
            with self._writing:
                self._warehouse.append(LOAD_CONTROL, watermarks_df.coalesce(1))
