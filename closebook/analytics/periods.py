"""Calendar-based analytics: resampled bars, forward-filled closes and as-of returns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.defaults import RUN_DATE
from closebook.functions.prices import from_cents, relative_change
from closebook.operators.daily import (
    close_price,
    get_daily_bars,
    history_window,
    last_close,
    get_valid_closes,
    read_daily_closes,
)
from closebook.sources.inputs import read_history

PERIODS = ("week", "month", "quarter", "year")


def resample_bars(bars: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Aggregate daily bars into one bar per ticker and calendar period.

    Weeks start on Monday, and partial periods are included.
    """
    period_keys = F.array(
        *(
            F.struct(
                F.lit(period).alias("period_type"),
                F.trunc("report_date", period).alias("period_start"),
            )
            for period in periods
        )
    )
    exploded = bars.select("*", F.inline(period_keys))
    return exploded.groupBy("ticker", "period_type", "period_start").agg(
        from_cents(F.min_by("open", "report_date")).alias("open_price"),
        from_cents(F.max("high")).alias("high_price"),
        from_cents(F.min("low")).alias("low_price"),
        from_cents(F.max_by("close", "report_date")).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("day_count"),
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars for long-range charts.

    Each bar has the period's first open, last close, highest high, lowest low and total volume.
    `day_count` shows which periods are partial.
    """
    return resample_bars(get_daily_bars(read_history(spark, data_dir)))


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill each close over the calendar days until the ticker's next close."""
    day = F.col("report_date")
    fill_end_date = F.coalesce(F.date_sub(F.lead(day).over(history_window()), 1), day)
    date_ranges = closes.select(
        "ticker", day, close_price(), fill_end_date.alias("last_covered")
    )
    return date_ranges.withColumn(
        "calendar_date", F.explode(F.sequence(day, "last_covered"))
    ).select(
        "ticker",
        "calendar_date",
        "close_price",
        day.alias("source_date"),
        F.datediff("calendar_date", day).cast("long").alias("age_days"),
    )


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes to every calendar day to align tickers across exchanges.

    Each date between a ticker's first and last day uses the latest close on or before it.
    `source_date` and `age_days` show how stale that close is.
    """
    return forward_fill_closes(read_daily_closes(spark, data_dir))


def compute_period_returns(raw: DataFrame, as_of: date) -> DataFrame:
    """Compute each ticker's latest close as of a date and its returns over four horizons.

    If `as_of` is a month end, the one-month and one-year base dates are also month ends.
    """
    as_of_col = F.lit(as_of)
    is_month_end = (as_of + timedelta(days=1)).day == 1

    def subtract_months(months: int) -> Column:
        day = F.add_months(as_of_col, -months)
        return F.last_day(day) if is_month_end else day

    base_dates = {
        "return_week": F.date_sub(as_of_col, 7),
        "return_month": subtract_months(1),
        "return_ytd": F.lit(date(as_of.year - 1, 12, 31)),
        "return_year": subtract_months(12),
    }
    day = F.col("report_date")
    by_ticker = get_valid_closes(raw).filter(day <= as_of_col).groupBy("ticker")
    closes = by_ticker.agg(
        F.max(day).alias("last_date"),
        last_close().alias("cents"),
        *(
            last_close(day <= base_date).alias(name)
            for name, base_date in base_dates.items()
        ),
    )
    returns = (
        relative_change(F.col("cents"), F.col(name)).alias(name) for name in base_dates
    )
    return closes.select("ticker", "last_date", close_price(), *returns)


def latest_performance(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute one-week, one-month, year-to-date and one-year returns per ticker for screening.

    Each horizon starts from the latest close on or before its base date. The return is null if the
    ticker has no such close.
    """
    return compute_period_returns(read_history(spark, data_dir), as_of)
