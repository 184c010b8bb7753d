"""Symbol-level jobs: onboarding new symbols and unioning per-symbol sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.deliveries import fetch_history
from closebook.operators.staging import stage_bars
from closebook.plans.transform import rebuild_symbols, start_warehouse
from closebook.session import materialize, run_concurrently
from closebook.sources.inputs import read_history, read_input
from closebook.sources.symbol_sources import SymbolSources
from closebook.sources.warehouse import Warehouse
from closebook.sources.watchlists import chosen_symbols


def union_symbol_sources(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Union the watchlist symbols' raw sources into one table; quarantine symbols with no source.

    Sources are named `raw_<ticker in lower case>`, so each holds all case variants of its ticker.
    Rows pass through unchanged, tagged with their `source_name`.
    """
    warehouse = Warehouse(spark, root)
    sources = SymbolSources(warehouse)
    sources.store([read_history(spark, data_dir)])
    symbols = read_input(spark, data_dir, "watchlists")
    combined, _ = run_concurrently(
        spark,
        lambda: warehouse.table("combined_sources").replace(sources.combine(symbols)),
        lambda: warehouse.quarantine("symbols_without_source").replace(
            sources.unresolved(symbols)
        ),
    )
    return combined.read()


def onboard(
    warehouse: Warehouse, feed: DataFrame, watchlist_symbols: DataFrame
) -> DataFrame:
    """Backfill bars and metrics for watchlist symbols with no history, and return those symbols.

    A symbol counts as onboarded once it has history, so history is written last: retrying a run
    that failed earlier picks up the same new symbols.
    """
    existing_symbols = warehouse.raw.read().selectExpr("ticker AS symbol").distinct()
    new_symbols = materialize(
        watchlist_symbols.join(existing_symbols, "symbol", "left_anti")
    )
    bars = materialize(fetch_history(feed, new_symbols))
    delivered_symbols = bars.selectExpr("ticker AS symbol").distinct()
    symbols_without_bars = new_symbols.join(delivered_symbols, "symbol", "left_anti")
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_symbols(warehouse, stage_bars(bars), new_symbols),
        lambda: warehouse.quarantine("symbols_without_bars").replace(
            symbols_without_bars
        ),
    )
    warehouse.raw.append(bars)
    return new_symbols


def onboard_symbols(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Add new watchlist symbols to history and the mart; return the mart with an `is_new` flag.

    A symbol is new if it is absent from raw history. It is backfilled with every day in the feed,
    and no other symbol is recomputed. New symbols with no bars in the feed are quarantined.
    """
    warehouse = Warehouse(spark, root)
    start_warehouse(warehouse, data_dir)
    feed = read_input(spark, data_dir, "vendor_bars")
    new_symbols = onboard(warehouse, feed, chosen_symbols(spark, data_dir))
    new_flags = new_symbols.selectExpr("symbol AS ticker", "true AS is_new")
    return (
        warehouse.mart.read()
        .join(new_flags, "ticker", "left")
        .fillna({"is_new": False})
    )
