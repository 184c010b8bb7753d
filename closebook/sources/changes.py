"""Row-level changes to stored tables. Each atomically rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.evaluation import evaluate_once
from closebook.intervals import Interval
from closebook.joins import skew_join, skew_join_condition
from closebook.sources.layouts import ByMonth, PartitionFilter, as_date_column
from closebook.sources.table import Table


def exclude_interval(
    df: DataFrame,
    date_column: str,
    interval: Interval,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Filter out rows within `interval`, for all tickers or only for `symbols`.

    Rows without a valid date are always retained.
    """
    with_date = df.withColumn(
        "parsed_day", evaluate_once(as_date_column(df, date_column))
    )
    in_interval = F.coalesce(interval.holds(F.col("parsed_day")), F.lit(False))
    if symbols is None:
        return with_date.filter(~in_interval).drop("parsed_day")
    delete_condition = skew_join_condition("ticker", "symbol") & in_interval
    return with_date.join(symbols, delete_condition, "left_anti").drop("parsed_day")


def replace_interval(
    table: Table,
    date_column: str,
    interval: Interval,
    df: DataFrame,
    *,
    symbols: DataFrame | None = None,
    initial: DataFrame | None = None,
    mark: int | None = None,
    clustered: bool = False,
) -> Table:
    """Delete rows within `interval`, for all tickers or only for `symbols`, and append `df`.

    This is not an upsert: dates missing from `df` are deleted, and `df` is appended as is, including
    rows outside the interval. If the table does not exist yet, it is seeded with `initial`.
    """
    partition_filter = _get_affected_partitions(table, date_column, interval, symbols)
    existing = (
        table.read(partition_filter) if initial is None or table.exists() else initial
    )
    retained = exclude_interval(existing, date_column, interval, symbols)
    result = retained.unionByName(df.select(*retained.columns))
    return table.replace(result, partition_filter, mark=mark, clustered=clustered)


def delete_interval(
    table: Table,
    date_column: str,
    interval: Interval,
    *,
    symbols: DataFrame | None = None,
) -> Table:
    """Delete rows within `interval`, for all tickers or only for `symbols`."""
    partition_filter = _get_affected_partitions(table, date_column, interval, symbols)
    retained = exclude_interval(
        table.read(partition_filter), date_column, interval, symbols
    )
    return table.replace(retained, partition_filter, clustered=True)


def replace_keys(
    table: Table,
    keys: DataFrame,
    df: DataFrame,
    *,
    mark: int | None = None,
    clustered: bool = False,
) -> Table:
    """Delete existing rows that match `keys` on all of its columns, and append `df`."""
    if not table.exists():
        return table.replace(df, mark=mark, clustered=clustered)
    affected_partitions = _find_partitions_for_keys(table, keys)
    existing = table.read(affected_partitions)
    retained = skew_join(existing, keys, keys.columns, "left_anti").select(
        *existing.columns
    )
    if clustered:
        retained = table.cluster(retained)
    result = retained.unionByName(df.select(*existing.columns))
    return table.replace(result, affected_partitions, mark=mark, clustered=clustered)


def append_new_rows(table: Table, df: DataFrame, *, mark: int | None = None) -> Table:
    """Deduplicate `df` and append the rows not already in the table, using null-safe equality."""
    new_rows = df.distinct().alias("new")
    if table.exists():
        existing = table.read(table.partitions_of(df)).alias("old")
        condition = F.expr(
            " AND ".join(f"new.{name} <=> old.{name}" for name in df.columns)
        )
        # An anti-join alone would shuffle the table even for a handful of new rows.
        new_rows = new_rows.join(
            existing.join(new_rows, condition, "left_semi"), condition, "left_anti"
        )
    return table.append(new_rows, mark=mark)


def _find_partitions_for_keys(table: Table, keys: DataFrame) -> set[int]:
    """Derive partitions from `keys` if it has all partition columns; otherwise scan the table."""
    layout = table.layout
    if layout is None:
        return {0}
    partition_columns = {layout.column, getattr(layout, "key", None) or layout.column}
    if partition_columns <= set(keys.columns):
        return table.partitions_of(keys)
    existing_keys = (
        table.read().select(*partition_columns.union(keys.columns)).distinct()
    )
    return table.partitions_of(existing_keys.join(keys, keys.columns, "left_semi"))


def _get_affected_partitions(
    table: Table, date_column: str, interval: Interval, symbols: DataFrame | None
) -> PartitionFilter | None:
    """Return a delete's partition filter, or None (all) if not partitioned by `date_column`."""
    layout = table.layout
    can_prune = isinstance(layout, ByMonth) and layout.column == date_column
    return table.cells(ByMonth.covering(interval), symbols) if can_prune else None
