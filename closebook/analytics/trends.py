"""Trend analytics on closing prices: moving average crossovers, drawdowns and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import LONG_WINDOW, SHORT_WINDOW
from closebook.functions.prices import from_cents, ratio_sort_key, relative_change
from closebook.operators.daily import (
    close_price,
    daily_returns,
    history_window,
    read_daily_closes,
    cumulative_window,
    trailing_mean,
    with_trailing_closes,
)
from closebook.schemas import PRICE_CHANGE


def find_crossovers(
    closes: DataFrame, short: int = SHORT_WINDOW, long: int = LONG_WINDOW
) -> DataFrame:
    """Find the days on which the short moving average crosses the long one, ignoring ties."""
    window = history_window()
    spread_sign = F.expr(
        f"signum(total_{short} * rows_{long} - total_{long} * rows_{short})"
    )
    signals = (
        with_trailing_closes(closes, short, long)
        .withColumn("side", spread_sign)
        .filter("side != 0")
    )
    signals = signals.withColumn("earlier_side", F.lag("side").over(window))
    return signals.filter("side != earlier_side").select(
        "ticker",
        "report_date",
        F.expr("if(side > 0, 'up', 'down') AS direction"),
        close_price(),
        trailing_mean(short).alias("short_mean"),
        trailing_mean(long).alias("long_mean"),
        relative_change(F.lead("cents").over(window), F.col("cents")).alias(
            "return_to_next"
        ),
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the mart's two moving averages, and the return until the next crossover.

    A crossover is a common signal of a new trend, and `return_to_next` shows what following it
    would have earned. `direction` is 'up' when the short average crosses above the long one.
    """
    return find_crossovers(read_daily_closes(spark, data_dir))


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    cents, peak = F.col("cents"), F.col("peak")
    date_at_peak = F.when(cents == peak, F.col("report_date"))
    df = closes.withColumn("peak", F.max(cents).over(cumulative_window()))
    df = df.withColumn("peak_date", F.max(date_at_peak).over(cumulative_window()))

    # A drawdown period runs from one peak date to the next, which is its recovery date.
    ticker_window = Window.partitionBy("ticker")
    rank_window = ticker_window.orderBy(
        ratio_sort_key(F.col("trough.cents"), peak), "peak_date"
    )
    max_drawdowns = (
        df.groupBy("ticker", "peak_date", "peak")
        .agg(F.min(F.struct("cents", "report_date")).alias("trough"))
        .withColumn(
            "recovery_date",
            F.lead("peak_date").over(ticker_window.orderBy("peak_date")),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
    has_drawdown = F.col("trough.cents") < peak
    return max_drawdowns.select(
        "ticker",
        F.expr("1 - trough.cents / peak AS max_drawdown"),
        F.when(has_drawdown, F.col("peak_date")).alias("peak_date"),
        F.when(has_drawdown, F.col("trough.report_date")).alias("trough_date"),
        F.when(has_drawdown, F.col("recovery_date")).alias("recovery_date"),
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's maximum drawdown: the largest peak-to-trough loss in closing price.

    Returns one row per ticker, with the peak date, trough date and recovery date, if any. A ticker
    that never declined has a drawdown of 0 and null dates.
    """
    return compute_max_drawdowns(read_daily_closes(spark, data_dir))


def find_streaks(closes: DataFrame) -> DataFrame:
    """Group consecutive rising, falling or unchanged closes into streaks (gaps and islands)."""
    change = F.expr("cents - previous_cents")
    direction = F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")
    daily_moves = (
        daily_returns(closes)
        .withColumn("direction", direction)
        .withColumn(
            "turned", F.col("direction") != F.lag("direction").over(history_window())
        )
        .withColumn("streak", F.count_if("turned").over(cumulative_window()))
    )
    streaks = daily_moves.groupBy("ticker", "streak", "direction").agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.count("*").alias("day_count"),
        from_cents(F.sum(change), PRICE_CHANGE).alias("total_change"),
    )
    return streaks.select(
        "ticker", "start_date", "end_date", "direction", "day_count", "total_change"
    )


def close_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's history into streaks. Long flat streaks suggest halts or stale prices.

    Returns one row per streak of 'up', 'down' or 'flat' days, with its length and total change.
    """
    return find_streaks(read_daily_closes(spark, data_dir))
