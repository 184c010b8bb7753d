"""Daily aggregation that packs each week into one row to reduce shuffle size.

Most days have a single bar, so grouping by day removes few rows and still costs a hash table entry
and a shuffled row per day. Grouping by week, with an array slot for each day, collapses duplicates
just as well and produces a fifth of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.session import materialize, repartition_by_size

_DAYS_PER_WEEK = 7


def pack_weeks(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by `keys` and `week`, producing an array of daily values for each SQL aggregate."""
    slotted_df = df.selectExpr(
        "*",
        f"pmod(unix_date(report_date), {_DAYS_PER_WEEK}) AS slot",
        "report_date - slot AS week",
    )
    array_columns = []
    for name, aggregate in aggregates.items():
        daily_sql = ", ".join(
            f"{aggregate} FILTER (WHERE slot = {slot})"
            for slot in range(_DAYS_PER_WEEK)
        )
        array_columns.append(F.expr(f"array({daily_sql}) AS {name}"))
    return slotted_df.groupBy(*keys, "week").agg(*array_columns)


def unpack_weeks(
    weekly_df: DataFrame, keys: Sequence[str], first_column: str, *other_columns: str
) -> DataFrame:
    """Explode weekly arrays into rows by `keys` and `report_date`, skipping null `first_column`."""
    daily_df = weekly_df.selectExpr(
        *keys,
        "week",
        *other_columns,
        f"posexplode({first_column}) AS (slot, {first_column})",
    )
    return daily_df.filter(f"{first_column} IS NOT NULL").selectExpr(
        *keys,
        "week + slot AS report_date",
        first_column,
        *(f"{name}[slot] AS {name}" for name in other_columns),
    )


def aggregate_by_ticker_day(df: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate by ticker and day, and partition by ticker for downstream window functions.

    The first aggregate must be null if and only if a day has no rows, e.g. `max(cents)`, `sum(1)`.
    """
    weekly_df = repartition_by_size(pack_weeks(df, ["ticker"], **aggregates), "ticker")
    return unpack_weeks(weekly_df, ["ticker"], *aggregates)


def count_rows_per_day(df: DataFrame) -> DataFrame:
    """Return the row count per ticker and day as `ticker, report_date, copies`."""
    return unpack_weeks(
        pack_weeks(df, ["ticker"], copies="sum(1)"), ["ticker"], "copies"
    )


def find_duplicate_days(df: DataFrame) -> DataFrame:
    """Return duplicate `ticker, report_date` keys, materialized to give joins size statistics."""
    return materialize(count_rows_per_day(df).filter("copies > 1").drop("copies"))
