"""Approximate aggregations using mergeable sketches, so shuffle size is independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.dates import utc_day
from closebook.operators.daily import daily_returns, read_daily_closes, with_exchange
from closebook.operators.feed import with_bar_day
from closebook.sources.inputs import read_input

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_return_quantiles(
    closes: DataFrame, listings: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily return `QUANTILES` per exchange and month, within 1 / `accuracy` in rank."""
    month_start = F.trunc("report_date", "month").alias("month_start")
    returns = with_exchange(daily_returns(closes), listings)
    monthly_stats = returns.groupBy("exchange_code", month_start).agg(
        F.count("*").alias("return_count"),
        F.percentile_approx("daily_return", list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = {
        name: F.get("estimates", index) for index, name in enumerate(QUANTILES)
    }
    return monthly_stats.withColumns(quantile_cols).drop("estimates")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per exchange and month.

    The tails show the size of extreme daily moves. Each estimate is an observed return within about
    0.05% of the target rank, and `return_count` is exact.
    """
    listings = read_input(spark, data_dir, "listings")
    return estimate_return_quantiles(read_daily_closes(spark, data_dir), listings)


def estimate_feed_counts(feed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Count rows, distinct symbols, distinct bars and cumulative distinct bars per UTC fetch date.

    Distinct counts use theta sketches, which keep the smallest 2 ** `lg_nom_entries` hashes. They
    are exact up to that many values, within about 1% beyond that, and unaffected by duplicates or
    row order.
    """
    bar_hash = F.when(F.isnotnull("report_date"), F.xxhash64("symbol", "report_date"))
    by_fetch_date = with_bar_day(feed).groupBy(
        utc_day(F.col("fetched_at")).alias("fetch_date")
    )
    daily_sketches = by_fetch_date.agg(
        F.count("*").alias("bar_rows"),
        F.theta_sketch_agg(F.xxhash64("symbol"), lg_nom_entries).alias("symbols"),
        F.theta_sketch_agg(bar_hash, lg_nom_entries).alias("bars"),
    )
    # An unpartitioned window is safe here because there is only one sketch per calendar day.
    running_window = Window.orderBy("fetch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketch = F.theta_union_agg("bars", lg_nom_entries).over(running_window)
    return daily_sketches.select(
        "fetch_date",
        "bar_rows",
        F.theta_sketch_estimate("symbols").alias("distinct_symbols"),
        F.theta_sketch_estimate("bars").alias("distinct_bars"),
        F.theta_sketch_estimate(cumulative_sketch).alias("distinct_bars_so_far"),
    )


def approx_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the feed consists of duplicate deliveries.

    For each UTC fetch date, returns the exact row count and approximate counts of distinct symbols,
    distinct bars and cumulative distinct bars.
    """
    return estimate_feed_counts(read_input(spark, data_dir, "vendor_bars"))
