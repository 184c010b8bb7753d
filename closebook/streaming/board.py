"""A live price board with each symbol's latest close, day-over-day change and moving averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from closebook.defaults import LONG_WINDOW, SHORT_WINDOW
from closebook.functions.prices import from_cents
from closebook.operators.daily import get_feed_closes
from closebook.schemas import (
    CLOSING_METRICS,
    DAY,
    LONG,
    PRICE_CHANGE,
    TEXT,
    build_schema,
)
from closebook.session import repartition_for_compute
from closebook.sources.changes import replace_keys
from closebook.sources.inputs import stream_input
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import process_available_batches

_CLOSE = build_schema(report_date=DAY, load_id=LONG, cents=LONG)
_BOARD = build_schema(
    build_schema(symbol=TEXT), CLOSING_METRICS[1:], recent=ArrayType(_CLOSE)
)


def build_board_rows(closes_df: DataFrame) -> DataFrame:
    """Build one board row per symbol, deduplicating each `report_date` by highest `load_id`.

    `recent` holds the latest deduplicated closes, newest first. The feed never deletes a date, so
    a close evicted from this array is never needed again and a symbol needs no other state.
    """
    latest_close = F.max(F.struct(*_CLOSE.names))
    daily_df = closes_df.groupBy("symbol", "report_date").agg(
        latest_close.alias("close")
    )
    recent = F.slice(
        F.sort_array(F.collect_list("close"), asc=False), 1, LONG_WINDOW + 1
    )
    state_df = (
        repartition_for_compute(daily_df, "symbol")
        .groupBy("symbol")
        .agg(recent.alias("recent"))
    )
    delta_cents = F.expr("recent[0].cents - get(recent, 1).cents")
    return state_df.select(
        "symbol",
        F.expr("recent[0].report_date AS report_date"),
        from_cents(F.expr("recent[0].cents")).alias("close_price"),
        from_cents(delta_cents, PRICE_CHANGE).alias("close_price__dod_delta"),
        _mean_before_latest(SHORT_WINDOW).alias("close_price__avg_prev20days"),
        _mean_before_latest(LONG_WINDOW).alias("close_price__avg_prev50days"),
        "recent",
    )


def stream_latest_close(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Update the board with newly landed bars, including late corrections, and return it.

    The board has one row per symbol with its latest close, day-over-day change and two moving
    averages. It reads directly from the feed, so it is up to date before the daily run. For each
    date, the latest load takes precedence.
    """
    warehouse = Warehouse(spark, root)
    board = warehouse.hashed("board", "symbol", _BOARD)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        symbols_df = batch_df.select("symbol").distinct()
        buckets = board.partitions_of(symbols_df) if board.exists() else ()
        state_df = board.read(buckets).join(symbols_df, "symbol", "left_semi")
        updates_df = build_board_rows(
            state_df.select("symbol", F.inline("recent")).unionByName(batch_df)
        )
        replace_keys(board, symbols_df, updates_df, mark=batch_id, clustered=True)

    closes_df = get_feed_closes(stream_input(spark, data_dir, "vendor_bars"))
    process_available_batches(
        closes_df.select("symbol", *_CLOSE.names),
        upsert_batch,
        warehouse.progress_folder("board"),
    )
    return board.read().drop("recent")


def _mean_before_latest(window_size: int) -> Column:
    prior_closes = F.slice("recent.cents", 2, window_size)
    total = F.aggregate(
        prior_closes, F.lit(0).cast("long"), lambda acc, cents: acc + cents
    )
    return F.try_divide(total, 100 * F.size(prior_closes))
