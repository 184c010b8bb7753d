"""Closing metrics: each close, its change from the previous row and two moving averages.

Windows count a ticker's rows ordered by date and close, not calendar days, and duplicate rows each
occupy a position. Non-skewed tickers need one shuffle and one sort. Skewed tickers are split into
slices first; see `closebook.operators.crowding`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.defaults import LONG_WINDOW, SHORT_WINDOW
from closebook.functions.prices import from_cents, price_cents
from closebook.intervals import Interval
from closebook.operators.crowding import SkewStrategy
from closebook.operators.staging import stage_bars
from closebook.operators.trailing import with_trailing_sums
from closebook.schemas import DAY_KEY, PRICE_CHANGE
from closebook.session import estimate_required_partitions, repartition_by_size

METRIC_KEY = [*DAY_KEY, "close_price", "close_price__dod_delta"]
SHORT_MEAN = "close_price__avg_prev20days"
LONG_MEAN = "close_price__avg_prev50days"

# Cents are summed as high and low nine-digit parts, so that no price can overflow a running total.
_SPLIT_BASE = 10**9

_FRAME_SUMS = ("short_cents", "short_closes", "long_cents", "long_closes")


@dataclass(frozen=True)
class WindowSizes:
    """Number of preceding rows in the short and long moving averages."""

    short: int = SHORT_WINDOW
    long: int = LONG_WINDOW

    @property
    def reach(self) -> int:
        """Maximum lookback: the number of preceding rows that can affect a row."""
        return max(self.short, self.long)


def compute_metrics(
    staged_df: DataFrame,
    crowding: SkewStrategy | None = None,
    frames: WindowSizes = WindowSizes(),
    tasks: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the six mart columns from staged bars, merging rows with the same `METRIC_KEY`.

    If `crowding` is omitted, eagerly runs a Spark job to count the rows per ticker.
    """
    cents = price_cents(F.col("close_price")).alias("cents")
    closes = staged_df.select("ticker", "report_date", cents)
    sliced = (crowding or SkewStrategy.of(staged_df)).slices(
        closes, frames.reach, tasks
    )
    return _merge_duplicates(_with_frame_sums(sliced, frames)).select(
        "ticker",
        "report_date",
        from_cents(F.col("cents")).alias("close_price"),
        from_cents(F.col("delta"), PRICE_CHANGE).alias("close_price__dod_delta"),
        F.expr(f"try_divide(short_cents, 100 * short_closes) AS {SHORT_MEAN}"),
        F.expr(f"try_divide(long_cents, 100 * long_closes) AS {LONG_MEAN}"),
        *keep,
    )


def compute_paired_metrics(
    old_df: DataFrame, new_df: DataFrame, crowding: SkewStrategy
) -> list[DataFrame]:
    """Compute co-partitioned marts for two sets of staged bars, keeping each row's `slice`."""
    num_partitions = estimate_required_partitions(
        select_close_columns(old_df).union(select_close_columns(new_df))
    )
    return [
        compute_metrics(df, crowding, tasks=num_partitions, keep=["slice"])
        for df in (old_df, new_df)
    ]


def compute_metrics_from_raw(
    raw_df: DataFrame, interval: Interval | None = None
) -> DataFrame:
    """Stage stored raw bars, optionally filtered to an interval, and compute the mart."""
    return compute_metrics(stage_bars(raw_df, interval), SkewStrategy.of(raw_df))


def get_lookback_closes(
    staged_df: DataFrame, frames: WindowSizes = WindowSizes()
) -> DataFrame:
    """Return each ticker's latest closes, as many as are needed to compute later days' metrics.

    Spark applies the limit in each task before the shuffle, so skewed tickers are not a bottleneck.
    """
    latest_first = Window.partitionBy("ticker").orderBy(
        F.desc("report_date"), F.desc_nulls_first("close_price")
    )
    ranked = select_close_columns(staged_df).withColumn(
        "place", F.row_number().over(latest_first)
    )
    return ranked.filter(F.col("place") <= frames.reach).drop("place")


def select_close_columns(staged_df: DataFrame) -> DataFrame:
    """Select the staged columns that the metrics use."""
    return staged_df.select("ticker", "report_date", "close_price")


def find_changed_symbols(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return `symbol`s whose closes, duplicates included, differ between two sets of staged bars."""
    counts = _count_by_version(
        _union_versions(select_close_columns(old_df), select_close_columns(new_df))
    )
    return counts.filter("old != new").selectExpr("ticker AS symbol").distinct()


def find_changed_days(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return `ticker, report_date, change_type` for days on which two marts differ in any value.

    Each mean is a single division of two exact sums, so floats can be compared without a tolerance.
    Rows are shuffled once, by ticker and year, and both aggregations reuse that partitioning. For
    the output of `compute_paired_metrics`, only days that may differ are shuffled, most of them
    with their values set to null.
    """
    change_type = (
        F.when(F.bool_or("restated"), "update")
        .when(F.sum("old") == 0, "insert")
        .when(F.sum("new") == 0, "delete")
        .when(F.bool_or(F.expr("old != new")), "update")
    )
    combined = _union_versions(old_df, new_df)
    if "slice" in combined.columns:
        combined = _compare_within_slices(combined)
    else:
        combined = combined.withColumn("restated", F.lit(False))
    combined = repartition_by_size(
        combined.withColumn("year", F.year("report_date")), "ticker", "year"
    )
    changes = (
        _count_by_version(combined)
        .groupBy(*DAY_KEY, "year")
        .agg(change_type.alias("change_type"))
    )
    return changes.filter("change_type IS NOT NULL").drop("year")


def _union_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )


def _count_by_version(combined: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the two versions, as `old` and `new`."""
    counts = F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    return combined.groupBy(*combined.drop("is_new").columns).agg(*counts)


def _compare_within_slices(combined: DataFrame) -> DataFrame:
    """Diff days in the same slice of both marts: drop unchanged days and flag the rest `restated`.

    A day is never split across slices, so the slice contains all its rows. Other days keep their
    values, because a skewed ticker's day may fall in a different slice in each mart.
    """
    value_cols = combined.drop(*DAY_KEY, "slice", "is_new").columns
    day_window = Window.partitionBy("ticker", "slice", "report_date").orderBy(
        *value_cols
    )
    day_frame = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_frame = day_window.rangeBetween(Window.currentRow, Window.currentRow)
    unmatched = combined.withColumns(
        {
            "restated": F.min("is_new").over(day_frame)
            != F.max("is_new").over(day_frame),
            "surplus": F.sum(F.expr("if(is_new, 1, -1)")).over(peer_frame),
        }
    ).filter("surplus != 0")
    masked_cols = (
        F.when(~F.col("restated"), F.col(name)).alias(name) for name in value_cols
    )
    return unmatched.select(*DAY_KEY, *masked_cols, "restated", "is_new")


def _history_window(*tie_breakers: str) -> WindowSpec:
    slice_window = Window.partitionBy("ticker", "slice")
    return slice_window.orderBy("report_date", F.asc_nulls_last("cents"), *tie_breakers)


def _with_frame_sums(closes: DataFrame, frames: WindowSizes) -> DataFrame:
    """Add `position`, `delta` and `_FRAME_SUMS`, then drop rows included only for lookback.

    Each frame's sums are weighted by the other frame's row count. This leaves individual means
    unchanged, but gives merged rows the same mean as joining them to both frames and averaging.
    """
    window = _history_window("copy")
    df = closes.withColumns(
        {
            "position": F.row_number().over(window),
            "previous": F.lag("cents").over(window),
        }
    )
    sum_inputs = {
        "high": F.expr(f"cents div {_SPLIT_BASE}"),
        "low": F.expr(f"cents % {_SPLIT_BASE}"),
        "closes": F.expr("int(cents IS NOT NULL)"),
    }
    df = with_trailing_sums(df, window, sum_inputs, (frames.short, frames.long))

    def build_sum_exprs(prefix: str, size: int, other_size: int) -> list[str]:
        weight = f"double(rows_{other_size}) * weight"
        return [
            f"{weight} * (high_{size} * {_SPLIT_BASE}D + low_{size}) AS {prefix}_cents",
            f"{weight} * closes_{size} AS {prefix}_closes",
        ]

    return df.filter("weight > 0").selectExpr(
        *closes.columns,
        "position",
        "cents - previous AS delta",
        *build_sum_exprs("short", frames.short, frames.long),
        *build_sum_exprs("long", frames.long, frames.short),
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on date, close and delta, summing `_FRAME_SUMS` into the last row of each group.

    Rows with the same date and close are adjacent, and all but the first have a delta of 0, or null
    if the close is null. The existing sort is reused, whereas a groupBy would hash every row twice.
    """
    peer_frame = _history_window().rangeBetween(Window.currentRow, Window.currentRow)
    is_repeat = F.expr("delta <=> 0 OR cents IS NULL")
    merged_sums = {
        name: F.when(
            is_repeat, F.sum(F.when(is_repeat, df[name])).over(peer_frame)
        ).otherwise(df[name])
        for name in _FRAME_SUMS
    }
    is_last = F.col("position") == F.max("position").over(peer_frame)
    return df.withColumns({**merged_sums, "stays": is_last | ~is_repeat}).filter(
        "stays"
    )
