"""Row numbers and trailing window frames within each ticker's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.closing import WindowSizes
from closebook.operators.weeks import aggregate_by_ticker_day
from closebook.session import repartition_for_compute

_DUPLICATES_PER_CHUNK = 1000


def compute_row_frames(
    df: DataFrame, window_sizes: WindowSizes = WindowSizes()
) -> DataFrame:
    """Number each ticker's rows by date and compute the size and start date of their frames.

    Only a day's first `window_sizes.reach` rows can have frames that include an earlier day, so
    only they go through the per-ticker window. The rest are derived from the day's row count.
    """
    days_df = aggregate_by_ticker_day(df, copies="sum(1)")
    running_count = F.sum("copies").over(
        Window.partitionBy("ticker").orderBy("report_date")
    )
    days_df = days_df.withColumn("rows_before", running_count - F.col("copies"))
    return _expand_leading_duplicates(days_df, window_sizes).unionByName(
        _expand_remaining_duplicates(days_df, window_sizes)
    )


def _expand_leading_duplicates(
    days_df: DataFrame, window_sizes: WindowSizes
) -> DataFrame:
    indices_sql = (
        f"sequence(rows_before + 1, rows_before + least(copies, {window_sizes.reach}))"
    )
    expanded_df = days_df.select(
        "ticker", F.expr(f"explode({indices_sql}) AS date_index"), "report_date"
    )

    window = Window.partitionBy("ticker").orderBy("date_index")
    preceding_count = F.col("date_index") - 1
    first_date = F.min("report_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {"previous_date": F.lag("report_date").over(window)}
    for name, width in (("short", window_sizes.short), ("long", window_sizes.long)):
        columns[f"{name}_rows"] = F.least(preceding_count, F.lit(width))
        columns[f"{name}_start"] = F.coalesce(
            F.lag("report_date", width).over(window), first_date
        )
    return expanded_df.withColumns(columns)


def _expand_remaining_duplicates(
    days_df: DataFrame, window_sizes: WindowSizes
) -> DataFrame:
    """Generate the rows whose frames lie within their own day, in chunks spread across tasks."""
    first_sql = f"rows_before + {window_sizes.reach + 1}"
    last_sql = "rows_before + copies"
    chunks_df = days_df.filter(F.col("copies") > window_sizes.reach).selectExpr(
        "ticker",
        "report_date",
        f"explode(sequence({first_sql}, {last_sql}, {_DUPLICATES_PER_CHUNK})) AS first",
        f"{last_sql} AS last",
    )
    expanded_df = repartition_for_compute(chunks_df, "ticker", "first").selectExpr(
        "ticker",
        f"explode(sequence(first, least(first + {_DUPLICATES_PER_CHUNK - 1}, last))) AS date_index",
        "report_date",
    )
    report_date = F.col("report_date")
    return expanded_df.withColumns(
        {
            "previous_date": report_date,
            "short_rows": F.lit(window_sizes.short),
            "short_start": report_date,
            "long_rows": F.lit(window_sizes.long),
            "long_start": report_date,
        }
    )
