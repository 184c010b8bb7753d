"""Command-line entry point: `python -m closebook.llm QUERY DATA_DIR OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from closebook.llm import queries
from closebook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="closebook.llm", description="Run a corpus operator."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name in queries.__all__:
        query = getattr(queries, name)
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
