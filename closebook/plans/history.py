"""Raw history maintenance: load replay, range deletes, upserts and compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.intervals import Interval
from closebook.joins import skew_join
from closebook.operators.feed import as_raw_bars
from closebook.operators.loads import replay_loads
from closebook.operators.staging import filter_valid_dates, with_report_date
from closebook.operators.weeks import find_duplicate_days
from closebook.plans.extract import initial_history
from closebook.plans.transform import quarantine_undated
from closebook.schemas import DAY_KEY, NUMBER_FIELDS, RAW_BARS
from closebook.session import materialize, run_concurrently
from closebook.sources.changes import delete_interval
from closebook.sources.inputs import read_history, read_input
from closebook.sources.warehouse import Warehouse
from closebook.sources.watchlists import Symbols, chosen_symbols

# Conflicting bars for a day resolve to the maximum by these fields; null sorts lowest, NaN highest.
_PRECEDENCE = ("volume", "close", "open", "high", "low")


def replay_range_loads(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Replay all landed loads on `raw_bars` to apply corrections and remove withdrawn bars.

    In `load_id` order, each load deletes its symbol's date range and appends its own bars, if any.
    The result overwrites raw history; `load_id` is null on pre-existing rows. Every run starts
    from the original `raw_bars`, so the job is idempotent.
    """
    warehouse = Warehouse(spark, root)
    raw, loads, feed = (
        read_input(spark, data_dir, name)
        for name in ("raw_bars", "feed_loads", "vendor_bars")
    )
    history = warehouse.raw.replace(replay_loads(raw, loads, feed))
    warehouse.applied_loads.replace(loads)
    return history.read()


def purge_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: Interval = Interval(date(2024, 1, 31), date(2024, 3, 1)),
    symbols: Symbols | None = None,
    root: str | None = None,
) -> DataFrame:
    """Delete an interval from raw history for the given symbols and return the remaining rows.

    Use this to remove known bad bars. Only the interval's months are rewritten, and rows without a
    valid date are always retained. `symbols` defaults to the watchlist symbols.
    """
    history = Warehouse(spark, root).raw.create(initial_history(spark, data_dir))
    delete_interval(
        history, "date", interval, symbols=chosen_symbols(spark, data_dir, symbols)
    )
    return history.read().select(*RAW_BARS.names)


def merge_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two sets of dated bars into one bar per ticker and day, with the merge `action`.

    The highest `load_id` takes precedence (null sorts lowest), so repeating a merge changes no bar.
    """
    columns = [*DAY_KEY, *NUMBER_FIELDS, "load_id"]
    combined = stored.select(*columns, F.lit(True).alias("stored")).unionByName(
        incoming.select(*columns, F.lit(False).alias("stored"))
    )
    merged = combined.groupBy(*DAY_KEY).agg(
        F.max(F.struct("load_id", *_PRECEDENCE)).alias("winner"),
        F.when(F.bool_and("stored"), "kept")
        .when(F.bool_or("stored"), "updated")
        .otherwise("inserted")
        .alias("action"),
    )
    return merged.select(
        *DAY_KEY, *_winner_numeric_columns(), "winner.load_id", "action"
    )


def upsert_latest_bars(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the feed into a history table with one bar per ticker and day.

    Unlike a range load, this never deletes, so a partial delivery cannot create a gap. The first
    run seeds the table from `raw_bars`, and later runs merge into the stored table. `action` is
    'kept', 'updated' or 'inserted'. Rows without a valid date are quarantined.
    """
    warehouse = Warehouse(spark, root)
    table = warehouse.table("merged_history")
    raw = with_report_date(initial_history(spark, data_dir))
    feed = as_raw_bars(read_input(spark, data_dir, "vendor_bars"))
    stored = table.read() if table.exists() else filter_valid_dates(raw)
    run_concurrently(
        spark,
        lambda: table.replace(merge_bars(stored, filter_valid_dates(feed))),
        lambda: quarantine_undated(
            warehouse, "upsert_latest_bars", raw.unionByName(feed)
        ),
    )
    return table.read()


def compact_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated bars with `copies` and `variants` counts, and the rejected variants.

    Duplicate (ticker, day) keys are found first, so values are compared only for those keys.
    """
    duplicate_keys = find_duplicate_days(bars)
    duplicate_bars = skew_join(bars, duplicate_keys, DAY_KEY, "left_semi")
    variants = duplicate_bars.groupBy(*DAY_KEY, *NUMBER_FIELDS)
    variants = materialize(variants.agg(F.count("*").alias("copies")))
    bar = F.struct(*_PRECEDENCE)
    resolved = variants.groupBy(*DAY_KEY).agg(
        F.max(bar).alias("winner"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
    )

    unique = bars.join(duplicate_keys, DAY_KEY, "left_anti")
    deduped = unique.selectExpr(
        *DAY_KEY, *NUMBER_FIELDS, "1L AS copies", "1L AS variants"
    ).union(resolved.select(*DAY_KEY, *_winner_numeric_columns(), "copies", "variants"))
    candidates = skew_join(variants, resolved.select(*DAY_KEY, "winner"), DAY_KEY)
    return deduped, candidates.filter(bar != F.col("winner")).drop("winner")


def compact_raw_history(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Deduplicate history to one bar per ticker and day, counting its copies and variants.

    Duplicates distort the moving averages. When bars conflict, the highest-volume one is kept, as
    it is most likely to be complete. Rejected variants and undated rows are quarantined.
    """
    warehouse = Warehouse(spark, root)
    raw = read_history(spark, data_dir)
    deduped, rejected = compact_bars(filter_valid_dates(raw))
    compacted, _, _ = run_concurrently(
        spark,
        lambda: warehouse.table("compacted_history").replace(deduped),
        lambda: warehouse.quarantine("losing_variants").replace(rejected),
        lambda: quarantine_undated(warehouse, "compact_raw_history", raw),
    )
    return compacted.read()


def _winner_numeric_columns() -> list[Column]:
    return [F.col(f"winner.{name}") for name in NUMBER_FIELDS]
