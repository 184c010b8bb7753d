"""Trailing-window indicators. As in the mart, window frames always exclude the current day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import LONG_WINDOW, SHORT_WINDOW
from closebook.functions.prices import from_cents, relative_change
from closebook.operators.daily import (
    close_price,
    get_daily_bars,
    history_window,
    read_daily_closes,
    cumulative_window,
    trailing_mean,
    with_returns,
)
from closebook.operators.trailing import with_trailing_sums
from closebook.schemas import PRICE_CHANGE, PRICE_FIELDS
from closebook.sources.inputs import read_history

MOVING_AVERAGE_WINDOWS = (5, SHORT_WINDOW, LONG_WINDOW, 201)
TRADING_DAYS_PER_YEAR = 252
DAYS_IN_52_WEEKS = 364

# The `quote` column packs a close and its date into one integer that sorts by close, then date.
_FIRST_DAY = "DATE '0001-01-01'"
_DAY_NUMBER = f"datediff(report_date, {_FIRST_DAY})"
_DAY_LIMIT = 10**7


def compute_moving_averages(
    bars: DataFrame, widths: tuple[int, ...] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Return one row per bar and price field, with its change and a moving average per width."""
    window = history_window()
    prices = {name: F.col(name) for name in PRICE_FIELDS}
    changes = {
        f"{name}_change": price - F.lag(price).over(window)
        for name, price in prices.items()
    }
    df = with_trailing_sums(bars.withColumns(changes), window, prices, widths)
    field_structs = [
        F.struct(
            F.lit(name).alias("price_field"),
            price.alias("price"),
            F.col(f"{name}_change").alias("delta"),
            *(trailing_mean(width, name).alias(f"mean_{width}") for width in widths),
        )
        for name, price in prices.items()
    ]
    return df.select(
        "ticker", "report_date", F.inline(F.array(*field_structs))
    ).withColumns(
        {
            "price": from_cents(F.col("price")),
            "delta": from_cents(F.col("delta"), PRICE_CHANGE),
        }
    )


def multi_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily changes and moving averages of all four prices over several window sizes.

    Each clean bar produces four rows, one per `price_field`, with the change and the means of up to
    5, 21, 51 and 201 preceding bars.
    """
    return compute_moving_averages(get_daily_bars(read_history(spark, data_dir)))


def compute_bollinger_bands(
    closes: DataFrame, width: int = SHORT_WINDOW, num_std: int = 2
) -> DataFrame:
    """Classify each close as above, inside or below the Bollinger Bands of a full trailing window.

    With n closes, `scaled_variance` is n(n-1) times their variance and `scaled_diff` is n times the
    close's difference from their mean. Both are integers, so the boundary comparison is exact.
    """
    cents = F.col("cents")
    decimal_cents = cents.cast("decimal(12)")
    values = {"total": cents, "squares": decimal_cents * decimal_cents}
    df = with_trailing_sums(closes, history_window(), values, (width,))
    total = F.col(f"total_{width}").cast("decimal(16)")
    scaled_variance = (
        F.col(f"squares_{width}").cast("decimal(28)") * width - total * total
    )
    scaled_diff = F.expr(f"{width} * cents - total_{width}").cast("decimal(16)")
    is_inside = scaled_diff * scaled_diff * (width - 1) <= scaled_variance * (
        num_std**2 * width
    )
    return df.filter(f"rows_{width} = {width}").select(
        "ticker",
        "report_date",
        close_price(),
        trailing_mean(width).alias("trailing_mean"),
        (F.sqrt(scaled_variance.cast("double") / (width * (width - 1))) / 100).alias(
            "trailing_sd"
        ),
        F.when(is_inside, "inside")
        .when(scaled_diff > 0, "above")
        .otherwise("below")
        .alias("band"),
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close with Bollinger Bands two standard deviations around its short mean.

    `band` is 'above', 'inside' or 'below'; a close outside the bands is unusual for that ticker.
    Days with fewer than 21 preceding closes are excluded.
    """
    return compute_bollinger_bands(read_daily_closes(spark, data_dir))


def compute_volatility(closes: DataFrame, width: int = SHORT_WINDOW) -> DataFrame:
    """Compute daily and cumulative returns, and the annualised volatility of preceding returns."""
    first_close = F.first("cents").over(cumulative_window())
    return_stddev = F.stddev_samp("daily_return").over(
        history_window().rowsBetween(-width, -1)
    )
    return with_returns(closes).select(
        "ticker",
        "report_date",
        close_price(),
        "daily_return",
        relative_change(F.col("cents"), first_close).alias("cumulative_return"),
        (return_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
    )


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and volatility, which unlike price changes are comparable across tickers.

    Returns one row per ticker and day, with the daily return, the cumulative return since the first
    close, and the annualised standard deviation of up to 21 preceding returns.
    """
    return compute_volatility(read_daily_closes(spark, data_dir))


def compute_rolling_highs_lows(
    closes: DataFrame, calendar_days: int = DAYS_IN_52_WEEKS
) -> DataFrame:
    """Compute the high and low close of the preceding `calendar_days`, and flag new highs and lows.

    A sliding window would rescan a year of closes for every row. Instead, dates are bucketed into
    blocks of that length, so each lookback is a prefix of its own block plus a suffix of the
    previous one, and both need only a running min/max (van Herk, 1992). Each close is therefore
    replicated into the next block, with `lent` marking the copy.
    """
    df = closes.withColumn(
        "quote", F.expr(f"cents * {_DAY_LIMIT} + {_DAY_NUMBER}")
    ).selectExpr(
        "*",
        "explode(array(false, true)) AS lent",
        f"{_DAY_NUMBER} % {calendar_days} AS place",
    )
    block_window = Window.partitionBy(
        "ticker", F.expr(f"{_DAY_NUMBER} div {calendar_days} + int(lent)")
    )
    prefix_window = block_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("place"))
    block_quote = F.expr("if(lent, NULL, quote)")
    prev_block_quote = F.expr("if(lent, quote, NULL)")
    df = df.withColumns(
        {
            "high": F.greatest(
                F.max(block_quote).over(prefix_window),
                F.max(prev_block_quote).over(suffix_window),
            ),
            "low": F.least(
                F.min(block_quote).over(prefix_window),
                F.min(prev_block_quote).over(suffix_window),
            ),
        }
    )
    high_sql = f"high div {_DAY_LIMIT}"
    low_sql = f"low div {_DAY_LIMIT}"
    return df.filter("NOT lent").select(
        "ticker",
        "report_date",
        close_price(),
        from_cents(F.expr(high_sql)).alias("prior_high"),
        F.expr(f"{_FIRST_DAY} + int(high % {_DAY_LIMIT}) AS high_date"),
        from_cents(F.expr(low_sql)).alias("prior_low"),
        F.expr(f"coalesce(cents > {high_sql}, false) AS new_high"),
        F.expr(f"coalesce(cents < {low_sql}, false) AS new_low"),
    )


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticker's 52-week closing high and low, and flag new highs and lows.

    Unlike the moving averages, the lookback is 364 calendar days, regardless of the row count.
    `high_date` is the most recent date on which the high was reached.
    """
    return compute_rolling_highs_lows(read_daily_closes(spark, data_dir))


def compute_volume_metrics(bars: DataFrame, width: int = SHORT_WINDOW) -> DataFrame:
    """Compute relative volume, trailing volume-weighted close and on-balance volume per bar."""
    window = history_window()
    # Volumes are floats, so subtracting running totals would lose precision.
    trailing_window = window.rowsBetween(-width, -1)
    volume, close = F.col("volume"), F.col("close")
    direction = F.coalesce(F.signum(close - F.lag(close).over(window)), F.lit(0))
    df = bars.withColumns(
        {
            "mean_volume": F.avg(volume).over(trailing_window),
            "mean_turnover": F.avg(volume * close / 100).over(trailing_window),
            "signed_volume": direction * volume,
        }
    )
    return df.select(
        "ticker",
        "report_date",
        volume,
        "mean_volume",
        F.try_divide(volume, "mean_volume").alias("relative_volume"),
        F.try_divide("mean_turnover", "mean_volume").alias("weighted_close"),
        F.sum("signed_volume").over(cumulative_window()).alias("on_balance_volume"),
    )


def trailing_volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume metrics for each bar, to show how much trading supports a price move.

    `relative_volume` and the volume-weighted `weighted_close` use up to 21 preceding bars.
    `on_balance_volume` is the running total of up-day volume minus down-day volume.
    """
    return compute_volume_metrics(get_daily_bars(read_history(spark, data_dir)))
