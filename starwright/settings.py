"""Configuration options shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from starwright.functions.dates import Calendar


@dataclass(frozen=True)
class Settings:
    """Storage, source and timing options for a job.

    Jobs never read the system clock, so the same sources and settings always produce the same tables.

    Attributes:
        warehouse_dir: Directory of the stored tables. If unset, the job uses a temporary directory under
            ``spark.checkpoint.dir`` that lasts for the lifetime of the Spark application.
        as_of: Timestamp of a full load, used for the audit columns and to anchor the calendar range.
        calendar_as_of: Overrides ``as_of`` as the calendar anchor, for loads into an existing calendar.
        run_times: Timestamps of the incremental runs, ascending. All but the last are catch-up runs
            that only see data received before their timestamp; the last sees all data.
        cleansed: Whether reports use cleansed values throughout. By default they use the original source
            values, regardless of how the warehouse stores them, unless a report documents otherwise.
        buckets: Bucket count for new tables that are updated by key, such as dimensions. An update rewrites
            every bucket it touches, so use far more buckets than keys per batch. Fixed at table creation.
        source_format: Format of the extracts: parquet, orc, json, csv, or table for catalog tables.
        widen_types: Whether to accept source columns with a narrower numeric type than the declared one.
        quarantine_unreadable: Whether to quarantine malformed CSV or JSON records in ``unreadable_<table>``,
            with their raw text and file name, instead of failing the job. Fact streams always fail on them.
        max_files_per_batch: Maximum number of files per streaming micro-batch.
        trigger_interval: Keeps a stream running and polling at this interval, such as "5 minutes".
            If unset, a stream stops after processing the available files.
    """

    warehouse_dir: str | None = None
    as_of: datetime = datetime(2025, 1, 1)
    run_times: tuple[datetime, ...] = (
        datetime(2025, 1, 1),
        datetime(2025, 4, 1),
        datetime(2025, 7, 1),
    )
    cleansed: bool = False
    buckets: int | None = None
    source_format: str = "parquet"
    max_files_per_batch: int | None = None
    trigger_interval: str | None = None
    calendar_as_of: datetime | None = None
    widen_types: bool = False
    quarantine_unreadable: bool = False

    def __post_init__(self) -> None:
        if not self.run_times or list(self.run_times) != sorted(set(self.run_times)):
            raise ValueError(
                "run_times must hold at least one time, in ascending order without repeats"
            )
        if self.buckets is not None and self.buckets < 1:
            raise ValueError("a table needs at least one bucket")
        if any(timestamp.tzinfo for timestamp in (self.as_of, *self.run_times)):
            raise ValueError(
                "times are local, like those of the sources, and take no time zone"
            )

    @property
    def calendar(self) -> Calendar:
        """The initial calendar for a full load."""
        return Calendar.around(self.calendar_as_of or self.as_of)

    @property
    def report_day(self) -> date:
        """The last complete day before the last run, used as the end date of time-series reports."""
        return self.run_times[-1].date() - timedelta(1)


DEFAULT_SETTINGS = Settings()
