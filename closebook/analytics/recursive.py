"""Technical indicators defined by a recurrence over a ticker's full history."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.daily import close_price, get_daily_bars, read_daily_closes
from closebook.operators.recurrences import Columns, Steps, run_recurrence
from closebook.sources.inputs import read_history


def compute_macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the close, their difference `macd` and its signal line."""

    def recurrence(columns: Columns, steps: Steps) -> Columns:
        close = columns["cents"] / 100
        fast_ema, slow_ema = (
            _smooth_exponentially(close, steps, 2 / (span + 1)) for span in (fast, slow)
        )
        macd = fast_ema - slow_ema
        return {
            "fast": fast_ema,
            "slow": slow_ema,
            "signal": _smooth_exponentially(macd, steps, 2 / (signal + 1)),
        }

    return run_recurrence(
        closes, recurrence, "fast double, slow double, signal double"
    ).selectExpr(
        "ticker",
        "report_date",
        f"fast AS ema_{fast}",
        f"slow AS ema_{slow}",
        "round(fast - slow, 6) AS macd",
        "round(signal, 6) AS macd_signal",
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) of the close, which lag less than simple averages.

    Returns the 12- and 26-day EMAs, their difference `macd` and its 9-day signal line per ticker
    and day. All start from the first close and use the full history.
    """
    return compute_macd(read_daily_closes(spark, data_dir))


def compute_rsi_and_atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range from the end of the first period.

    Both use Wilder's smoothing: seed with the simple mean of the first `period` values, then weight
    each new value by 1 / `period`.
    """

    def recurrence(columns: Columns, steps: Steps) -> Columns:
        high = columns["high"]
        low = columns["low"]
        close = columns["close"]
        prev_close = np.roll(close, 1)
        moves = {
            "gain": np.maximum(close - prev_close, 0),
            "loss": np.maximum(prev_close - close, 0),
            "true_range": np.max(
                [high - low, abs(high - prev_close), abs(low - prev_close)], axis=0
            ),
        }
        # Skip the first step because a ticker's first bar has no previous close.
        return {
            name: _smooth_exponentially(move, steps[1:], 1 / period, period)
            for name, move in moves.items()
        }

    prices = bars.drop("open", "volume")
    smoothed = run_recurrence(
        prices, recurrence, "gain double, loss double, true_range double"
    )
    return smoothed.filter("NOT isnan(gain)").selectExpr(
        "ticker",
        "report_date",
        "try_divide(100 * gain, gain + loss) AS rsi",
        "true_range / 100 AS atr",
    )


def smoothed_strength_and_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and average true range (ATR).

    Output starts at each ticker's 15th bar. `rsi` is the percentage of recent movement that was
    upward, from 0 to 100. `atr` is the average daily range, including gaps from the previous close.
    """
    return compute_rsi_and_atr(get_daily_bars(read_history(spark, data_dir)))


def find_swing_points(closes: DataFrame, reversal_percent: int = 10) -> DataFrame:
    """Find alternating peaks and troughs confirmed by a reversal, assuming an initial uptrend."""

    def recurrence(columns: Columns, steps: Steps) -> Columns:
        cents = columns["cents"]
        dates = columns["report_date"]
        trend = np.ones_like(cents)
        extreme_idx = np.arange(len(cents))
        confirmed_on = np.full_like(dates, np.datetime64("NaT"))
        for rows in steps[1:]:
            prev_trend = trend[rows - 1]
            prev_extreme_idx = extreme_idx[rows - 1]
            trend_move = (cents[rows] - cents[prev_extreme_idx]) * prev_trend
            is_reversal = (
                -100 * trend_move >= reversal_percent * cents[prev_extreme_idx]
            )
            confirmed_on[prev_extreme_idx[is_reversal]] = dates[rows[is_reversal]]
            trend[rows] = np.where(is_reversal, -prev_trend, prev_trend)
            extreme_idx[rows] = np.where(
                is_reversal | (trend_move > 0), rows, prev_extreme_idx
            )
        return {"trend": trend, "cents": cents, "confirmed_on": confirmed_on}

    daily_trends = run_recurrence(
        closes, recurrence, "trend long, cents long, confirmed_on date"
    )
    return daily_trends.filter("confirmed_on IS NOT NULL").select(
        "ticker",
        "report_date",
        F.expr("if(trend > 0, 'peak', 'trough') AS kind"),
        close_price(),
        "confirmed_on",
    )


def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's peaks and troughs confirmed by a reversal of at least 10%.

    This reduces a price history to its major moves. A swing is not known until `confirmed_on`, so
    the final, unconfirmed extreme is omitted.
    """
    return find_swing_points(read_daily_closes(spark, data_dir))


def _smooth_exponentially(
    values: np.ndarray, steps: Steps, alpha: float, warm_up: int = 1
) -> np.ndarray:
    """Apply exponential smoothing, seeded with the mean of the first `warm_up` values.

    Positions before the seed are NaN.
    """
    smoothed = np.full(len(values), np.nan)
    if len(steps) >= warm_up:
        seed_rows = steps[warm_up - 1]
        smoothed[seed_rows] = (
            sum(values[seed_rows - lag] for lag in range(warm_up)) / warm_up
        )
    for rows in steps[warm_up:]:
        previous = smoothed[rows - 1]
        smoothed[rows] = previous + alpha * (values[rows] - previous)
    return smoothed
