"""Command-line interface: ``python -m dealmeter JOB --input FOLDER [--output FOLDER] ...``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from dealmeter import audits, estimates, plans, streaming
from dealmeter.rules import Rules
from dealmeter.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for package in (plans, streaming, audits, estimates)
    for name, job in inspect.getmembers(package, inspect.isfunction)
}


def _read_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


# CLI option settings, keyed by job parameter name.
OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "help": "where the job keeps its tables; a trial without",
    },
    "sender": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:NAME",
        "help": "the function that makes the remote calls",
    },
    "rules": {
        "type": _read_rules,
        "metavar": "FILE",
        "help": "business constants as JSON",
    },
    "max_attempts": {"type": int, "help": "how often a request may be sent in all"},
    "through": {
        "type": dt.date.fromisoformat,
        "help": "the date up to which runs are made",
    },
    "account_id": {"help": "the account to look up"},
    "opportunity_ids": {
        "nargs": "+",
        "metavar": "ID",
        "help": "the only deals to provision",
    },
    "kinds": {"nargs": "+", "metavar": "KIND", "help": "the kinds of message to read"},
    "quantities": {"type": int, "nargs": "+", "help": "the quantities to price"},
    "lateness": {"help": "a watermark delay, such as '7 days'"},
}

# CLI options used to build the ``feed`` parameter, keyed by ``Feed`` field name.
FEED_OPTIONS = {
    "folder": {
        "help": "the folder in which files land; without one the input is replayed"
    },
    "interval": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "max_files_per_batch": {"type": int, "help": "the most files in one micro-batch"},
    "replay_batches": {"type": int, "help": "the number of micro-batches in a replay"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="dealmeter", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--input", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--report", metavar="FOLDER", help="a new folder for the result"
        )
        parameters = inspect.signature(job).parameters
        for parameter, settings in OPTIONS.items():
            if parameter in parameters:
                subparser.add_argument(_to_cli_flag(parameter), **settings)
        if "feed" in parameters:
            for field, settings in FEED_OPTIONS.items():
                subparser.add_argument(
                    _to_cli_flag(f"feed_{field}"), dest=field, **settings
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, and write its result as Parquet or show the first rows."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    if "sender" in arguments and "output" not in arguments:
        parser.error("--sender needs --output, or the next run would repeat every call")
    name = arguments.pop("job")
    source = arguments.pop("input")
    report_path = arguments.pop("report", None)
    feed_options = {
        field: arguments.pop(field) for field in FEED_OPTIONS if field in arguments
    }
    if feed_options:
        arguments["feed"] = streaming.Feed(**feed_options)

    result = JOBS[name](build_session(f"dealmeter {name}"), source, **arguments)
    if report_path is None:
        result.show()
    else:
        result.write.parquet(report_path)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
