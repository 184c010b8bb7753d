"""Streaming jobs on the vendor feed: distinct bar versions, hourly metrics and price alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.defaults import SHORT_WINDOW
from closebook.functions.dates import utc_day, utc_hour
from closebook.functions.prices import is_finite
from closebook.joins import skew_join
from closebook.operators.daily import get_feed_closes, read_daily_closes, with_exchange
from closebook.operators.feed import with_bar_day
from closebook.schemas import (
    DAY,
    DOUBLE,
    INSTANT,
    LONG,
    PRICE_FIELDS,
    TEXT,
    build_schema,
)
from closebook.sources.changes import append_new_rows, replace_keys
from closebook.sources.inputs import read_input, stream_input
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import process_available_batches

_BAR_VERSIONS = build_schema(
    symbol=TEXT, report_date=DAY, **dict.fromkeys(PRICE_FIELDS, DOUBLE), volume=LONG
)
_HOURS = build_schema(
    hour_start=INSTANT,
    exchange_code=TEXT,
    load_count=LONG,
    bar_rows=LONG,
    unusable_rows=LONG,
    newest_date=DAY,
)
_ALERTS = build_schema(symbol=TEXT, report_date=DAY, direction=TEXT, baseline=DOUBLE)


def stream_distinct_bars(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Deduplicate the feed by bar version, regardless of how late a duplicate arrives.

    Most feed rows are redeliveries. A version is identified by its symbol, date and OHLCV values,
    so a correction adds a new row. Returns all versions seen so far.
    """
    warehouse = Warehouse(spark, root)
    versions = warehouse.monthly("bar_versions", "report_date", _BAR_VERSIONS)

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        append_new_rows(versions, bars, mark=batch_id)

    feed = stream_input(spark, data_dir, "vendor_bars").filter("bar_time IS NOT NULL")
    stream = with_bar_day(feed).select(*_BAR_VERSIONS.names)
    process_available_batches(
        stream, process_batch, warehouse.progress_folder("bar_versions")
    )
    return versions.read()


def count_hourly_load_rows(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Count rows per fetch hour, symbol and load. Counts are additive across micro-batches."""
    close = F.col("close")
    is_usable = F.isnotnull("bar_time") & is_finite(close) & (close > 0)
    hour_start = utc_hour(F.col("fetched_at")).alias("hour_start")
    counts = bars.groupBy(hour_start, "symbol", "load_id").agg(
        F.count("*").alias("bar_rows"),
        F.count_if(~is_usable).alias("unusable_rows"),
        F.to_date(F.max("bar_time")).alias("newest_date"),
    )
    counts = counts.withColumn("fetch_date", utc_day(F.col("hour_start")))
    return with_exchange(counts, listings, "symbol")


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count loads, bars and unusable bars per exchange and UTC fetch hour to monitor feed health.

    A bar is unusable if it lacks a date or a finite, positive close. Late-arriving rows update the
    hour they were fetched in. Symbols without an exchange are grouped under a null `exchange_code`.
    """
    warehouse = Warehouse(spark, root)
    load_hours = warehouse.monthly("feed_load_hours", "fetch_date")
    monitor = warehouse.table("feed_monitor", _HOURS)

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        counts = count_hourly_load_rows(bars, read_input(spark, data_dir, "listings"))
        load_hours.append(
            counts.withColumn("batch_id", F.lit(batch_id).cast("long")), mark=batch_id
        )
        appended = load_hours.read().filter(F.col("batch_id") == batch_id)
        hours = appended.select("hour_start").distinct()
        affected = load_hours.read(load_hours.partitions_of(appended)).join(
            hours, "hour_start", "left_semi"
        )
        metrics = affected.groupBy("hour_start", "exchange_code").agg(
            F.count_distinct("load_id").alias("load_count"),
            F.sum("bar_rows").alias("bar_rows"),
            F.sum("unusable_rows").alias("unusable_rows"),
            F.max("newest_date").alias("newest_date"),
        )
        replace_keys(monitor, hours, metrics, mark=batch_id)

    feed = stream_input(spark, data_dir, "vendor_bars")
    stream = feed.select("symbol", "load_id", "fetched_at", "bar_time", "close")
    process_available_batches(
        stream, process_batch, warehouse.progress_folder("feed_monitor")
    )
    return monitor.read()


def compute_baselines(closes: DataFrame, window_size: int = SHORT_WINDOW) -> DataFrame:
    """Return each `symbol`, its `last_day` and the `total` in cents of its last `days` closes."""
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("report_date"))
    )
    recent_closes = closes.withColumn("age", recency_rank).filter(
        F.col("age") <= window_size
    )
    return recent_closes.groupBy(F.col("ticker").alias("symbol")).agg(
        F.max("report_date").alias("last_day"),
        F.sum("cents").alias("total"),
        F.count("*").alias("days"),
    )


def detect_large_moves(
    closes: DataFrame, baselines: DataFrame, threshold_pct: int = 10
) -> DataFrame:
    """Return an alert for each close after `last_day` at least `threshold_pct` off its baseline."""
    moves = skew_join(closes, baselines, ["symbol"]).filter(
        f"report_date > last_day AND 100 * abs(cents * days - total) >= {threshold_pct} * total"
    )
    return moves.selectExpr(
        "symbol",
        "report_date",
        "if(cents * days > total, 'up', 'down') AS direction",
        "total / (100 * days) AS baseline",
    )


def stream_move_alerts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Alert once per symbol, date and direction when a new close is at least 10% off its baseline.

    The baseline is the mean of the last 21 stored closes, and only later dates can trigger alerts.
    Baselines are persisted on the first run and reused after a restart. Alerts are never retracted.
    """
    warehouse = Warehouse(spark, root)
    history = read_daily_closes(spark, data_dir)
    baselines = warehouse.table("alert_baselines").create(compute_baselines(history))
    alerts = warehouse.monthly("move_alerts", "report_date", _ALERTS)

    def process_batch(closes: DataFrame, batch_id: int) -> None:
        append_new_rows(
            alerts, detect_large_moves(closes, baselines.read()), mark=batch_id
        )

    feed = stream_input(spark, data_dir, "vendor_bars")
    stream = get_feed_closes(feed).select("symbol", "report_date", "cents")
    process_available_batches(
        stream, process_batch, warehouse.progress_folder("move_alerts")
    )
    return alerts.read()
