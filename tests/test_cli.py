from pathlib import Path

import pytest

from closebook.cli import JOBS, build_parser
from closebook.intervals import Interval
from tests.support.rows import day, values


def test_cli_options_match_job_parameters():
    args = build_parser().parse_args(
        "daily_run in --run-date 2024-07-01 --symbols A B --interval 2024-01-01 2024-02-01".split()
    )
    assert (args.run_date, args.symbols) == (day("2024-07-01"), ["A", "B"])
    assert (args.interval, args.root) == (Interval("2024-01-01", "2024-02-01"), None)


def test_readme_lists_all_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
