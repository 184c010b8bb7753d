"""Stock splits and dividends, which are present in the feed but not in raw history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import RELOAD_DAYS, RUN_DATE
from closebook.functions.prices import is_finite
from closebook.joins import skew_join
from closebook.operators.daily import close_price, get_feed_closes, read_daily_closes
from closebook.operators.feed import with_bar_day
from closebook.schemas import DAY_KEY
from closebook.session import materialize
from closebook.sources.inputs import read_input

MIN_SPLIT_RATIO = 0.001
MAX_SPLIT_RATIO = 1000.0


def extract_stock_splits(feed: DataFrame) -> DataFrame:
    """Return splits as `ticker, report_date, ratio`, using each day's latest load with a ratio."""
    bars = with_bar_day(feed).withColumnsRenamed(
        {"symbol": "ticker", "stock_splits": "ratio"}
    )
    is_split = F.col("ratio").between(MIN_SPLIT_RATIO, MAX_SPLIT_RATIO)
    # Splits are rare, so only deduplicate days for which at least one load reported a split.
    split_keys = materialize(bars.filter(is_split).select(*DAY_KEY).distinct())
    return (
        skew_join(bars.filter("ratio IS NOT NULL"), split_keys, DAY_KEY, "left_semi")
        .groupBy(*DAY_KEY)
        .agg(F.max(F.struct("load_id", "ratio"))["ratio"].alias("ratio"))
        .filter(is_split)
    )


def adjust_for_splits(
    closes: DataFrame, splits: DataFrame, reload_days: int = RELOAD_DAYS
) -> DataFrame:
    """Divide each close by the cumulative ratio of the splits after its last reload.

    Each day is reloaded for `reload_days` days, capped at the ticker's last stored date.
    """
    sorted_splits = F.sort_array(F.collect_list(F.struct("report_date", "ratio")))
    ticker_splits = splits.groupBy("ticker").agg(sorted_splits.alias("splits"))
    last_date = F.max("report_date").over(Window.partitionBy("ticker"))
    unapplied_sql = "filter(splits, s -> s.report_date > last_reload)"
    split_factor = F.expr(
        f"coalesce(aggregate({unapplied_sql}, 1D, (factor, s) -> factor * s.ratio), 1)"
    )
    adjusted_close = F.expr("try_divide(cents / 100, split_factor) AS adjusted_close")
    return (
        closes.withColumn(
            "last_reload", F.least(F.date_add("report_date", reload_days), last_date)
        )
        .join(ticker_splits, "ticker", "left")
        .withColumn("split_factor", split_factor)
        .select("ticker", "report_date", close_price(), "split_factor", adjusted_close)
    )


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stock splits to stored closes that the rolling reload has not adjusted.

    Without this, a split looks like a price crash at the start of the reload window. For each
    ticker and day, `split_factor` is the product of the split ratios not yet applied to the close.
    """
    splits = extract_stock_splits(read_input(spark, data_dir, "vendor_bars"))
    return adjust_for_splits(read_daily_closes(spark, data_dir), splits)


def compute_trailing_dividends(feed: DataFrame, as_of: date) -> DataFrame:
    """Aggregate dividends per symbol over the year ending `as_of`, using each day's latest load."""
    day = F.col("report_date")
    dividend = F.col("dividends")
    trailing_year = get_feed_closes(feed).filter(
        (day > F.add_months(F.lit(as_of), -12)) & (day <= as_of)
    )
    trailing_year = trailing_year.withColumn(
        "paid", F.when(is_finite(dividend) & (dividend > 0), dividend)
    )
    latest_per_day = trailing_year.groupBy("symbol", day).agg(
        *(
            F.max(F.struct("load_id", name))[name].alias(name)
            for name in ("cents", "paid")
        )
    )
    totals = latest_per_day.groupBy("symbol").agg(
        F.count("paid").alias("payment_count"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("dividend_total"),
        F.max_by("cents", day).alias("cents"),
    )
    trailing_yield = F.expr("dividend_total / (cents / 100) AS trailing_yield")
    return totals.select(
        "symbol", "payment_count", "dividend_total", close_price(), trailing_yield
    )


def dividend_yield(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute trailing 12-month dividends and yield, deduplicating redelivered payments.

    Returns one row per symbol. The yield is the dividend total divided by the latest close.
    """
    return compute_trailing_dividends(read_input(spark, data_dir, "vendor_bars"), as_of)
