"""Clean daily series: one row per ticker and day, with prices in cents.

These series are the input to every analysis. Each day is deduplicated by a partial aggregation
before the first shuffle, and the result has at most one row per ticker and calendar day. Per-ticker
windows therefore stay small regardless of the raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.prices import (
    are_valid_prices,
    from_cents,
    relative_change,
    to_cents,
)
from closebook.operators.crowding import SkewStrategy
from closebook.operators.feed import with_bar_day
from closebook.operators.staging import filter_valid_dates
from closebook.operators.trailing import with_trailing_sums
from closebook.operators.weeks import aggregate_by_ticker_day
from closebook.schemas import DAY_KEY, NUMBER_FIELDS, PRICE_FIELDS
from closebook.session import estimate_required_partitions, repartition_by_size
from closebook.sources.inputs import read_history

MAX_VOLUME = 1e15

# Exclusive upper bound on a valid price in cents.
_CENTS_LIMIT = 10**12


def history_window(partition_key: str = "ticker") -> WindowSpec:
    """Return a per-ticker window ordered by ascending date."""
    return Window.partitionBy(partition_key).orderBy("report_date")


def cumulative_window(partition_key: str = "ticker") -> WindowSpec:
    """Return a per-ticker window from the first day through the current row."""
    return history_window(partition_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def get_valid_closes(raw_df: DataFrame) -> DataFrame:
    """Return `ticker, report_date, cents` for every raw row with a valid date and close."""
    valid_df = filter_valid_dates(raw_df.filter(are_valid_prices("close")))
    return valid_df.select("ticker", "report_date", to_cents("close").alias("cents"))


def get_daily_closes(raw_df: DataFrame) -> DataFrame:
    """Return the highest valid close per ticker and day as `ticker, report_date, cents`."""
    return aggregate_by_ticker_day(get_valid_closes(raw_df), cents="max(cents)")


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars in `data_dir` and return their daily closes."""
    return get_daily_closes(read_history(spark, data_dir))


def get_unrounded_daily_bars(
    raw_df: DataFrame, skew: SkewStrategy | None = None
) -> DataFrame:
    """Return the maximum of each OHLC price and `volume` over valid rows, per ticker and day.

    If `skew` is given, only skewed tickers are pre-aggregated, and the rest are shuffled once.
    """
    valid_df = raw_df.filter(
        are_valid_prices(*PRICE_FIELDS) & F.col("volume").between(0, MAX_VOLUME)
    )
    bars_df = filter_valid_dates(valid_df).select(*DAY_KEY, *NUMBER_FIELDS)

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        # Full bars are too wide to benefit from packing by week.
        return df.groupBy(*DAY_KEY).agg(
            *(F.max(name).alias(name) for name in NUMBER_FIELDS)
        )

    if skew is None:
        return repartition_by_size(aggregate_by_day(bars_df), "ticker")
    preaggregated_df = bars_df.filter(~skew.holds()).union(
        aggregate_by_day(bars_df.filter(skew.holds()))
    )
    return aggregate_by_day(
        preaggregated_df.repartition(estimate_required_partitions(raw_df), "ticker")
    )


def get_daily_bars(raw_df: DataFrame) -> DataFrame:
    """Return the output of `get_unrounded_daily_bars` with prices converted to cents."""
    return get_unrounded_daily_bars(raw_df).withColumns(
        {name: to_cents(name) for name in PRICE_FIELDS}
    )


def get_feed_closes(feed_df: DataFrame) -> DataFrame:
    """Return feed rows with a timestamp and a valid close, adding `report_date` and `cents`."""
    valid_df = feed_df.filter(F.isnotnull("bar_time") & are_valid_prices("close"))
    return with_bar_day(valid_df).withColumn("cents", to_cents("close"))


def last_close(condition: Column | None = None) -> Column:
    """Aggregate `get_valid_closes` rows to the daily close of the latest day, in cents.

    The date and close are packed into one integer so Spark can use hash aggregation; a struct
    would force it to sort all rows first.
    """
    packed = F.expr(f"unix_date(report_date) * {_CENTS_LIMIT} + cents")
    return F.pmod(
        F.max(packed if condition is None else F.when(condition, packed)),
        F.lit(_CENTS_LIMIT),
    )


def close_price() -> Column:
    """Convert the `cents` column to the decimal `close_price`."""
    return from_cents(F.col("cents")).alias("close_price")


def with_returns(closes_df: DataFrame) -> DataFrame:
    """Add `previous_cents` and `daily_return`, which are null on a ticker's first day."""
    lagged_df = closes_df.withColumn(
        "previous_cents", F.lag("cents").over(history_window())
    )
    return lagged_df.withColumn(
        "daily_return", relative_change(F.col("cents"), F.col("previous_cents"))
    )


def daily_returns(closes_df: DataFrame) -> DataFrame:
    """Apply `with_returns` and drop each ticker's first day."""
    return with_returns(closes_df).filter("previous_cents IS NOT NULL")


def with_trailing_closes(closes_df: DataFrame, *widths: int) -> DataFrame:
    """Add `total_<width>` and `rows_<width>`: the sum and count of the preceding closes."""
    return with_trailing_sums(
        closes_df, history_window(), {"total": F.col("cents")}, widths
    )


def trailing_mean(width: int, sum_prefix: str = "total") -> Column:
    """Return the mean price in currency units from trailing sums of cents; null if no rows."""
    return F.expr(f"try_divide({sum_prefix}_{width}, 100 * rows_{width})")


def with_exchange(
    df: DataFrame, listings_df: DataFrame, join_key: str = "ticker"
) -> DataFrame:
    """Add `exchange_code`, which is null for unlisted symbols."""
    return df.join(
        listings_df.selectExpr(f"symbol AS {join_key}", "exchange_code"),
        join_key,
        "left",
    )
