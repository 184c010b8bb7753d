"""Change tracking for loads: point-in-time mart snapshots, pending changes and close versions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions import day_sets
from closebook.functions.prices import from_cents, to_cents
from closebook.joins import skew_join
from closebook.operators.closing import (
    find_changed_days,
    compute_metrics,
    compute_paired_metrics,
)
from closebook.operators.crowding import SkewStrategy
from closebook.operators.daily import get_feed_closes
from closebook.operators.feed import as_raw_bars, filter_by_symbols, with_bar_day
from closebook.operators.loads import (
    merge_loads_into_history,
    get_covered_days,
    get_delivered_bars,
    replay_loads,
)
from closebook.operators.staging import filter_valid_dates, stage_bars
from closebook.operators.weeks import pack_weeks, unpack_weeks
from closebook.plans.extract import initial_history
from closebook.sources.inputs import pending_loads, read_history, read_input
from closebook.sources.warehouse import Warehouse

# Marks a day that exists but has no valid close; it sorts below any price in cents.
_NULL_CLOSE_SENTINEL = -(10**18)


def point_in_time_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2024, 7, 5, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the mart as of `moment`, using only the loads that landed before it.

    The loads are replayed on the original `raw_bars`. A naive `moment` is treated as UTC.
    """
    moment = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    landed = read_input(spark, data_dir, "feed_loads").filter(
        F.col("landed_at") < moment
    )
    raw, feed = (
        read_input(spark, data_dir, name) for name in ("raw_bars", "vendor_bars")
    )
    return compute_metrics(
        stage_bars(replay_loads(raw, landed, feed)),
        SkewStrategy.of(raw, as_raw_bars(feed)),
    )


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mart days that pending loads insert, delete or update.

    This lets consumers refresh incrementally. `change_type` is 'insert', 'delete' or 'update'. A
    corrected close also updates the later days whose moving averages include it.
    """
    loads = pending_loads(spark, data_dir)
    stored = initial_history(spark, data_dir)
    feed = read_input(spark, data_dir, "vendor_bars")
    symbols = loads.select("symbol").distinct()
    before = filter_by_symbols(stored, symbols)
    applied = Warehouse(spark, data_dir).applied_loads.read()
    after = merge_loads_into_history(
        before, loads, get_delivered_bars(feed, loads), applied
    )
    skew_strategy = SkewStrategy.of(stored, as_raw_bars(feed))
    return find_changed_days(
        *compute_paired_metrics(stage_bars(before), stage_bars(after), skew_strategy)
    )


def build_close_versions(feed: DataFrame, loads_per_range: int = 4096) -> DataFrame:
    """Return one row per run of consecutive loads with the same close for a symbol and day.

    Runs are collapsed within load id ranges first, then merged across range boundaries. This limits
    skew: however often a day is refetched, its final task receives only the collapsed runs.
    """
    day_key = ["symbol", "report_date"]
    closes = (
        get_feed_closes(feed)
        .groupBy(*day_key, "load_id")
        .agg(F.max("cents").alias("cents"))
    )
    range_no = F.expr(f"load_id div {loads_per_range}")
    closes = closes.withColumns({"range_no": range_no, "load_count": F.lit(1)})
    window = Window.partitionBy(*day_key).orderBy("load_id")
    return _merge_equal_closes(
        _merge_equal_closes(closes, [*day_key, "range_no"]), day_key
    ).select(
        *day_key,
        F.row_number().over(window).cast("long").alias("version_no"),
        from_cents(F.col("cents")).alias("close_price"),
        F.col("load_id").alias("from_load_id"),
        F.lead("load_id").over(window).alias("to_load_id"),
        "load_count",
    )


def _merge_equal_closes(closes: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Collapse consecutive rows with equal `cents` into the first row, summing `load_count`."""
    window = Window.partitionBy(*partition_cols).orderBy("load_id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = closes.withColumns(
        {
            "earlier": F.sum("load_count").over(window) - F.col("load_count"),
            "total": F.sum("load_count").over(full_window),
            "previous_cents": F.lag("cents").over(window),
        }
    ).filter("cents IS DISTINCT FROM previous_cents")
    merged_count = F.coalesce(F.lead("earlier").over(window), "total") - F.col(
        "earlier"
    )
    return run_starts.select(
        *partition_cols, "load_id", "cents", merged_count.alias("load_count")
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Store and return the version history of each close (SCD Type 2).

    This shows when the vendor revised a close. A version is valid from `from_load_id` until
    `to_load_id`, which is null for the current one. Reverting to an earlier close is a new version.
    """
    versions = build_close_versions(read_input(spark, data_dir, "vendor_bars"))
    return Warehouse(spark, root).table("close_versions").replace(versions).read()


def compute_load_effects(
    raw: DataFrame, loads: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count the days each load would add, drop, change or leave unchanged if applied alone."""
    cents = F.coalesce(to_cents("close"), F.lit(_NULL_CLOSE_SENTINEL))
    stored = filter_valid_dates(raw).withColumns(
        {"symbol": F.col("ticker"), "cents": cents}
    )
    delivered = with_bar_day(feed).withColumn("cents", cents)
    delivered = skew_join(delivered, loads, ["load_id", "symbol"])
    delivered = delivered.filter("report_date BETWEEN start_date AND end_date")

    new = pack_weeks(delivered, ["load_id", "symbol"], new="max(cents)")
    old = pack_weeks(stored, ["symbol"], old="max(cents)")
    weeks = skew_join(new, old, ["symbol", "week"], "left")
    diff_counts = unpack_weeks(weeks, ["load_id"], "new", "old").groupBy("load_id")
    diff_counts = diff_counts.agg(
        F.expr("count_if(old IS NULL) AS days_added"),
        F.expr("count_if(new != old) AS days_changed"),
        F.expr("count_if(new = old) AS days_same"),
    )

    effects = loads.join(diff_counts, "load_id", "left")
    effects = effects.join(
        _count_stored_days_in_range(stored, loads), "load_id", "left"
    ).fillna(0)
    return effects.selectExpr(
        "load_id",
        "symbol",
        "days_added",
        "stored_days - days_changed - days_same AS days_dropped",
        "days_changed",
        "days_same",
    )


def preview_load_changes(
    spark: SparkSession, data_dir: str, *, pending_only: bool = False
) -> DataFrame:
    """Dry-run each logged load in isolation against the original `raw_bars`.

    Counts the days in each load's range that it would add, drop, change or leave unchanged, based
    on each day's highest rounded close. Review a load that would drop many days before applying it.
    With `pending_only`, the loads not yet applied are compared with the current history.
    """
    feed = read_input(spark, data_dir, "vendor_bars")
    if pending_only:
        return compute_load_effects(
            read_history(spark, data_dir), pending_loads(spark, data_dir), feed
        )
    raw, loads = (
        read_input(spark, data_dir, name) for name in ("raw_bars", "feed_loads")
    )
    return compute_load_effects(raw, loads, feed)


def _count_stored_days_in_range(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Return `load_id, stored_days`, using day bitmasks to avoid joining loads to every bar."""
    day = F.col("report_date")
    blocks = stored.groupBy("symbol", day_sets.block_index(day).alias("block"))
    stored_masks = blocks.agg(day_sets.collect(day).alias("held"))
    # Spark's size estimate ignores that loads explode into many blocks, so it would broadcast them.
    overlaps = skew_join(
        get_covered_days(loads).hint("merge"), stored_masks, ["symbol", "block"]
    )
    return overlaps.groupBy("load_id").agg(
        F.expr("sum(bit_count(days & held)) AS stored_days")
    )
