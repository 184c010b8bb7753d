"""Range loads: each deletes a date range of one symbol and then appends its own rows.

Applying loads sequentially would scan the history once per load. Instead, the result is computed
directly: a row is kept unless a load with a higher id covers its symbol and date. This takes a
single anti-join and does not depend on the order in which the loads arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions import day_sets
from closebook.joins import skew_join, skew_join_condition
from closebook.operators.feed import as_raw_bars
from closebook.operators.staging import with_report_date


def get_covered_days(loads_df: DataFrame) -> DataFrame:
    """Return `symbol, load_id, block, days`, encoding each load's date range as day bitmasks."""
    start = F.col("start_date")
    end = F.col("end_date")
    blocks_df = loads_df.withColumn(
        "block", F.explode(day_sets.blocks_in_range(start, end))
    )
    day_mask = day_sets.range_mask(start, end, F.col("block"))
    return blocks_df.select("symbol", "load_id", "block", day_mask.alias("days"))


def keep_latest_load_per_day(
    coverage_df: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Remove the days covered by a later load from each `keys, load_id, block, days` row.

    Among loads with the same bitmask in a block, only the latest matters. For date ranges, this
    limits each window to 528 rows, however often a symbol is loaded.
    """
    candidates_df = coverage_df.groupBy(*keys, "block", "days").agg(
        F.max("load_id").alias("load_id")
    )
    latest_first = Window.partitionBy(*keys, "block").orderBy(F.desc("load_id"))
    superseded_mask = F.bit_or("days").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return candidates_df.withColumn(
        "days", day_sets.subtract_mask(F.col("days"), superseded_mask)
    ).filter("days != 0")


def get_active_days(loads_df: DataFrame) -> DataFrame:
    """Return `symbol, load_id, block, days` for each load's days that no later load covers."""
    return keep_latest_load_per_day(get_covered_days(loads_df))


def drop_superseded_rows(
    df: DataFrame, loads_df: DataFrame, symbol_column: str = "ticker"
) -> DataFrame:
    """Drop raw rows covered by a later load. A null `load_id` is older than every load."""
    df = with_report_date(df)
    active_days_df = get_active_days(loads_df).selectExpr(
        "symbol AS loaded", "block", "days", "load_id AS last_load"
    )
    report_date = F.col("report_date")
    is_superseded = [
        skew_join_condition(symbol_column, "loaded"),
        day_sets.block_index(report_date) == F.col("block"),
        day_sets.contains(F.col("days"), report_date),
        F.isnull("load_id") | F.expr("load_id < last_load"),
    ]
    return df.join(active_days_df, is_superseded, "left_anti")


def get_delivered_bars(feed_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the raw bars each load appends, matched by id and symbol even if out of range."""
    return as_raw_bars(feed_df.join(loads_df, ["load_id", "symbol"], "left_semi"))


def with_null_load_id(raw_df: DataFrame) -> DataFrame:
    """Add a null `load_id` to mark raw bars that predate the load log."""
    return raw_df.withColumn("load_id", F.lit(None).cast("long"))


def replay_loads(
    raw_df: DataFrame, loads_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Apply all loads to the raw history, tagging each row with the `load_id` that appended it."""
    history_df = with_report_date(with_null_load_id(raw_df))
    return drop_superseded_rows(
        history_df.unionByName(get_delivered_bars(feed_df, loads_df)), loads_df
    )


def merge_loads_into_history(
    history_df: DataFrame,
    loads_df: DataFrame,
    bars_df: DataFrame,
    applied_loads_df: DataFrame,
) -> DataFrame:
    """Merge loads and their bars into a history that already reflects `applied_loads_df`.

    Incoming bars are also checked against the applied loads, so a late-arriving load cannot
    overwrite a newer one. The merge is idempotent: each load replaces the rows it wrote before.
    """
    load_keys_df = loads_df.selectExpr("load_id", "symbol AS ticker")
    retained_df = skew_join(history_df, load_keys_df, load_keys_df.columns, "left_anti")
    symbols_df = loads_df.select("symbol").distinct()
    relevant_loads_df = loads_df.unionByName(
        skew_join(applied_loads_df, symbols_df, ["symbol"], "left_semi")
    )
    return drop_superseded_rows(retained_df, loads_df).unionByName(
        drop_superseded_rows(bars_df, relevant_loads_df)
    )
