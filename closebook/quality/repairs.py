"""Repair planning for price history: date ranges to refetch, and loads that rescale prices."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import RELOAD_DAYS, RUN_DATE
from closebook.intervals import Interval
from closebook.operators.daily import get_feed_closes, history_window, read_daily_closes
from closebook.operators.staging import filter_valid_dates
from closebook.operators.weeks import pack_weeks, aggregate_by_ticker_day, unpack_weeks
from closebook.quality.bars import price_spikes
from closebook.quality.coverage import missing_sessions, symbol_freshness
from closebook.session import materialize
from closebook.sources.inputs import pending_loads, read_history, read_input


def merge_ranges(ranges: DataFrame, bridge_days: int) -> DataFrame:
    """Merge each symbol's `first_day, last_day` ranges separated by at most `bridge_days` days.

    The `reasons` column lists the distinct `reason` values of each merged range.
    """
    window = Window.partitionBy("symbol").orderBy("first_day", "last_day", "reason")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "is_apart", F.datediff("first_day", prev_max_end) > bridge_days + 1
    )
    numbered = flagged.withColumn("range_no", F.count_if("is_apart").over(window))
    merged = numbered.groupBy("symbol", "range_no").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.array_join(F.sort_array(F.collect_set("reason")), ",").alias("reasons"),
    )
    return merged.drop("range_no")


def refetch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    bridge_days: int = 7,
) -> DataFrame:
    """Return the date ranges to request from the vendor to backfill watchlist symbols.

    Ranges cover gaps, price spikes, stale histories and symbols without history. A request costs
    more than a few extra bars, so ranges up to `bridge_days` apart are merged. Dates after a
    delisting are not backfilled.

    `start_date` and `end_date` follow `feed_loads` semantics: the vendor excludes the end date, but
    the load still deletes it. Each request is therefore extended to end on a date with no stored bar.
    """
    freshness = materialize(symbol_freshness(spark, data_dir, run_date=run_date))
    reload_start = Interval.ending(run_date, RELOAD_DAYS).start
    trailing_gaps = freshness.filter("status IN ('stale', 'no_history')").select(
        "symbol",
        F.coalesce(F.date_add("last_date", 1), F.lit(reload_start)).alias("first_day"),
        F.lit(run_date - timedelta(days=1)).alias("last_day"),
        F.col("status").alias("reason"),
    )
    gaps = missing_sessions(spark, data_dir)
    gaps = gaps.selectExpr("ticker", "first_missing", "last_missing", "'gap'")
    spikes = price_spikes(spark, data_dir)
    spikes = spikes.selectExpr("ticker", "report_date", "report_date", "'spike'")
    ranges = (
        trailing_gaps.union(gaps).union(spikes).join(freshness, "symbol", "left_semi")
    )
    delistings = read_input(spark, data_dir, "listings").select("symbol", "delisted_on")
    ranges = ranges.join(delistings, "symbol", "left")
    ranges = ranges.withColumn("last_day", F.least("last_day", "delisted_on"))
    ranges = _extend_over_stored_days(
        ranges.filter("first_day <= last_day"), read_history(spark, data_dir)
    )
    return merge_ranges(ranges, bridge_days).selectExpr(
        "symbol", "first_day AS start_date", "last_day + 1 AS end_date", "reasons"
    )


def _extend_over_stored_days(ranges: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Extend each `last_day` through the consecutive stored dates that immediately follow it."""
    stored_days = aggregate_by_ticker_day(filter_valid_dates(raw_bars), copies="sum(1)")
    island_key = F.date_sub("report_date", F.row_number().over(history_window()))
    island_ends = stored_days.withColumn("stretch", island_key).select(
        F.col("ticker").alias("symbol"),
        F.date_sub("report_date", 1).alias("last_day"),
        F.max("report_date")
        .over(Window.partitionBy("ticker", "stretch"))
        .alias("stretch_end"),
    )
    joined = ranges.join(island_ends, ["symbol", "last_day"], "left")
    return joined.withColumn("last_day", F.coalesce("stretch_end", "last_day"))


def detect_rescaled_loads(
    closes: DataFrame,
    loads: DataFrame,
    feed: DataFrame,
    min_days: int = 20,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return loads whose median ratio to the stored `closes` deviates from 1 beyond `tolerance`.

    Only bars within a load's date range are compared, and at least `min_days` dates must overlap.
    `seam_date` is the first overlapping date if `closes` starts before that range, otherwise null.
    """
    load_closes = (
        get_feed_closes(feed).drop("fetched_at").join(loads, ["load_id", "symbol"])
    )
    in_range = load_closes.filter("report_date BETWEEN start_date AND end_date")
    load_keys = ["load_id", "symbol", "start_date"]
    incoming = unpack_weeks(
        pack_weeks(in_range, load_keys, new="max(cents)"), load_keys, "new"
    )
    first_stored = F.min("report_date").over(history_window())
    stored = closes.withColumn("first_stored", first_stored).withColumnRenamed(
        "ticker", "symbol"
    )
    # Each group has at most one row per calendar day, so an exact median is cheap.
    loads = incoming.join(stored, ["symbol", "report_date"]).groupBy(*load_keys)
    loads = loads.agg(
        F.count("*").alias("common_days"),
        F.expr("median(new / cents) AS ratio"),
        F.expr(
            "if(min(first_stored) < start_date, min(report_date), NULL) AS seam_date"
        ),
    ).drop("start_date")
    return loads.filter(
        (F.col("common_days") >= min_days) & (F.abs(F.col("ratio") - 1) > tolerance)
    )


def load_rescalings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending loads that rescale stored closes, and the discontinuity each would introduce.

    After a split or dividend, the vendor adjusts every price it sends. Stored dates before the load
    keep the old scale, so the mart would show a spurious price move at `seam_date`.
    """
    feed = read_input(spark, data_dir, "vendor_bars")
    return detect_rescaled_loads(
        read_daily_closes(spark, data_dir), pending_loads(spark, data_dir), feed
    )
