"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from closebook import analytics, models, plans, quality, streaming
from closebook.intervals import Interval, to_day
from closebook.session import build_session
from closebook.sources.database import open_database

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, streaming, quality, analytics, models)
    for name in package.__all__
}


class _StoreInterval(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, Interval(*values))


# `add_argument` settings, keyed by the job parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "date": {"type": to_day, "metavar": "DAY"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "Interval": {
        "action": _StoreInterval,
        "type": to_day,
        "nargs": 2,
        "metavar": ("START", "END"),
    },
    "Symbols": {"nargs": "+", "metavar": "SYMBOL"},
    "Database": {"type": open_database, "metavar": "JDBC_URL_OR_PATH"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output", help="a new folder for the result, in place of a preview"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    result = JOBS[job](build_session(), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help=f"default: {parameter.default}" if parameter.default else None,
                **_ARGPARSE_OPTIONS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )
