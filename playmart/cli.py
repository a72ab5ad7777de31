"""The command line: ``python -m playmart --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from playmart import commands
from playmart.plans.loads import LoadStepError
from playmart.registry import JOBS, parameters, get_docstring_summary
from playmart.session import build_session
from playmart.storage import scratch_scope
from playmart.warehouse.store import MissingTableError

log = logging.getLogger("playmart")

MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it failed."""
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        _list_jobs()
        return 0

    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        with scratch_scope(spark):
            if (result := options.run(spark, options)) is not None:
                _write_or_show(result, options.output)
    except (
        LoadStepError,
        MissingTableError,
        PySparkException,
        FileNotFoundError,
        ValueError,
    ) as failure:
        log.error("%s", failure)
        return 1
    return 0


def _list_jobs() -> None:
    for name, job in JOBS.items():
        defaults = "".join(
            f" [{parameter}={value}]" for parameter, value in parameters(job).items()
        )
        print(f"{name:26} {get_docstring_summary(job)}{defaults}")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_source_arguments(
    parser: argparse.ArgumentParser, *, songs: bool = True
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--logs", required=True, help="the folder of daily JSON Lines files"
    )
    parser.add_argument(
        "--mapping",
        required=True,
        help="the file with the JSON path of each log column",
    )
    if songs:
        parser.add_argument(
            "--songs", required=True, help="the folder of one-song JSON files"
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart",
        description="A song-play warehouse on Spark. An argument @FILE reads further arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that the run command knows.")

    def command(
        run: Callable, *, on_warehouse: bool = True, has_result: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            run.__name__, help=get_docstring_summary(run), description=run.__doc__
        )
        sub.set_defaults(run=run)
        if on_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the folder that holds the tables"
            )
            sub.add_argument("--database", help="the catalog database for the tables")
            sub.add_argument(
                "--buckets",
                type=int,
                help="buckets of songs and songplays when they are replaced",
            )
        if has_result:
            sub.add_argument(
                "--output",
                help="a new folder for the whole result; without it the first rows are shown",
            )
        return sub

    command(commands.reset)

    load = _add_source_arguments(command(commands.load))
    load.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day the songs arrived; today by default",
    )
    load.add_argument(
        "--enforce-widths",
        action="store_true",
        help="a record with an over-long text is bad",
    )
    load.add_argument(
        "--name", help="what a merged delivery is known by; its contents by default"
    )
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first table that would refuse a row",
    )
    mode.add_argument(
        "--merge",
        action="store_true",
        help="add only what is new, instead of replacing the tables",
    )
    mode.add_argument(
        "--append",
        action="store_true",
        help="add all that staging gives, even if it is stored already",
    )
    mode.add_argument(
        "--stage-only",
        action="store_true",
        help="replace the staging tables and leave the others",
    )

    refresh = command(commands.refresh)
    refresh.add_argument(
        "--streamed",
        action="store_true",
        help="add the events that the ingest stream has staged",
    )
    mode = refresh.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first table that would refuse a row",
    )
    mode.add_argument(
        "--resume",
        metavar="LOAD_ID",
        help="skip the steps that a load of this name has finished",
    )

    withdraw = command(commands.withdraw)
    withdraw.add_argument("first_day", type=date.fromisoformat)
    withdraw.add_argument("last_day", type=date.fromisoformat)

    command(commands.check).add_argument("rule", choices=commands.CHECKS)
    command(commands.maintain, has_result=False).add_argument(
        "task", choices=commands.MAINTENANCE_TASKS
    )
    command(commands.superseded, has_result=False)
    command(commands.sql).add_argument("statement")

    stream = _add_source_arguments(
        command(commands.stream, has_result=False), songs=False
    )
    stream.add_argument("queries", nargs="+", choices=["ingest", *commands.STREAMS])
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it, the queries catch up and end',
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="take a backlog in batches of this size, oldest files first",
    )
    _add_source_arguments(command(commands.match))

    run = command(commands.run, on_warehouse=False)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="a warehouse, or a folder with the input tables as NAME.parquet",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="job parameter",
    )
    return parser
