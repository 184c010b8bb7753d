"""Rolling sums over trailing window frames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_trailing_sums(
    df: DataFrame,
    window: WindowSpec,
    columns: Mapping[str, Column],
    widths: Sequence[int],
) -> DataFrame:
    """Sum each of `columns` over up to `width` preceding rows, for every width.

    Adds `<name>_<width>` for each sum (0 if there are no values) and `rows_<width>` for the frame's
    row count. Spark recomputes a sliding frame for every row, whereas subtracting two running
    totals costs the same at any width. This is only exact for integers and decimals.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    running_totals = {
        name: F.coalesce(F.sum(column).over(preceding), zero)
        for name, column in columns.items()
    }
    running_totals["rows"] = F.count("*").over(preceding)
    df = df.withColumns(
        {f"running_{name}": total for name, total in running_totals.items()}
    )

    trailing_columns = {
        f"rows_{width}": F.expr(f"least(running_rows, {width})") for width in widths
    }
    for name in columns:
        total = F.col(f"running_{name}")
        for width in widths:
            trailing_columns[f"{name}_{width}"] = total - F.lag(total, width, 0).over(
                window
            )
    return df.withColumns(trailing_columns).drop(
        *(f"running_{name}" for name in running_totals)
    )
