"""Helpers for comparing a Spark result with a reference SQL query on the same input tables."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.schemas import INPUTS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            files = list(path.glob("*.parquet")) if path.is_dir() else [path]
            if files:
                connection.read_parquet(list(map(str, files))).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual_col.type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"
            )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_hash_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash shuffle, upstream shuffles first."""
    plan = re.sub(r"#\d+L?", "", physical_plan(df))
    return [
        (keys, int(n))
        for keys, n in re.findall(r"hashpartitioning\((.*), (\d+)\)", plan)
    ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting the time zone from timestamp types."""
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]
