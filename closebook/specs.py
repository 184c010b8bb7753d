"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each query lives in the `sql` folder of its job's package. They favour clear correctness over
performance, and the tests compare the Spark jobs against them. `${name}` includes another file,
and `${name(column)}` also substitutes `column` for that file's `$value` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([\w.]+)\))?\}")


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including fragments only used as includes."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively resolve its includes."""
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one SQL file named {name}, found {len(paths)}")
    return _INCLUDE_PATTERN.sub(
        _resolve_include, paths[0].read_text(encoding="utf-8").strip()
    )


def _resolve_include(include: re.Match) -> str:
    name, column = include.groups()
    return load_sql(name).replace("$value", column or "")
