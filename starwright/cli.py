"""Command-line interface: ``python -m starwright JOB --source DIR [--warehouse DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from starwright import jobs, learning, reports, streaming
from starwright.session import build_session
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.extracts import FORMAT_OPTIONS

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, reports, streaming, learning)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its result or write it as Parquet to a new directory."""
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    settings = Settings(
        warehouse_dir=args.warehouse,
        as_of=args.as_of,
        run_times=tuple(args.run_at or DEFAULT_SETTINGS.run_times),
        cleansed=args.cleansed,
        buckets=args.buckets,
        source_format=args.source_format,
        max_files_per_batch=args.max_files_per_batch,
        trigger_interval=args.trigger_interval,
        calendar_as_of=args.calendar_as_of,
        widen_types=args.widen_types,
        quarantine_unreadable=args.quarantine_unreadable,
    )
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(build_session(args.master), args.source, settings, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder of the extracts")
    common.add_argument(
        "--source-format",
        choices=FORMAT_OPTIONS,
        default=DEFAULT_SETTINGS.source_format,
    )
    common.add_argument(
        "--widen-types",
        action="store_true",
        help="accept narrower number types than the declared",
    )
    common.add_argument(
        "--quarantine-unreadable",
        action="store_true",
        help="set bad CSV and JSON records aside",
    )
    common.add_argument(
        "--warehouse", help="folder of the stored tables; without it, nothing is kept"
    )
    common.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=DEFAULT_SETTINGS.as_of,
        help="time of a full load",
    )
    common.add_argument(
        "--calendar-as-of",
        type=datetime.fromisoformat,
        help="time that places a new calendar",
    )
    common.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        action="append",
        help="time of an incremental run; repeat to catch up",
    )
    common.add_argument(
        "--cleansed",
        action="store_true",
        help="report cleansed values instead of the sources'",
    )
    common.add_argument(
        "--buckets", type=int, help="folders of a new table that is changed by key"
    )
    common.add_argument(
        "--max-files-per-batch",
        type=int,
        help="most files in one micro-batch of a stream",
    )
    common.add_argument(
        "--trigger-interval",
        help="keep a stream polling at this interval, such as '5 minutes'",
    )
    common.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    common.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows of the result to show"
    )

    parser = argparse.ArgumentParser(
        prog="starwright", description="Build, maintain and report on the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for option in _get_job_options(job):
            option_type = type(option.default)
            converter = date.fromisoformat if option_type is date else option_type
            kwargs = {
                bool: {"action": "store_true"},
                tuple: {"type": int, "nargs": "+"},
            }.get(option_type, {"type": converter})
            flag = "--" + option.name.replace("_", "-")
            job_parser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job-specific parameters that follow ``spark``, ``source_dir`` and ``settings``."""
    return list(inspect.signature(job).parameters.values())[3:]
