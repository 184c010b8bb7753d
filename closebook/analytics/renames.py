"""Detect securities stored under multiple tickers by matching identical bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.operators.components import find_connected_components, with_root
from closebook.operators.staging import filter_valid_dates
from closebook.schemas import NUMBER_FIELDS
from closebook.session import materialize
from closebook.sources.inputs import read_history

_BAR_COLUMNS = ["report_date", *NUMBER_FIELDS]
_HOLDERS_PER_TASK = 256


def group_renamed_tickers(raw: DataFrame, min_days: int = 20) -> DataFrame:
    """Group tickers that are transitively linked by identical bars on at least `min_days` days.

    Each group is identified by its most recently traded ticker.
    """
    is_valid = (F.least(*NUMBER_FIELDS) > 0) & (
        F.greatest(*NUMBER_FIELDS) < float("inf")
    )
    bars = filter_valid_dates(raw.dropna(subset=NUMBER_FIELDS).filter(is_valid)).select(
        "ticker", *_BAR_COLUMNS
    )
    tickers = bars.groupBy("ticker").agg(F.max("report_date").alias("last_date"))
    tickers = with_root(tickers, _find_ticker_components(bars, min_days))
    recency_key = F.struct(-F.unix_date("last_date"), "ticker")
    groups = tickers.groupBy("root").agg(
        F.min_by("ticker", recency_key).alias("current_ticker"),
        F.count("*").alias("group_size"),
    )
    return skew_join(tickers, groups, ["root"]).drop("root")


def renamed_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of renames to each security's current ticker.

    After a rename the vendor resends historical bars under the new ticker, which would double-count
    the security. Tickers are linked if they have identical bars on at least 20 days.
    """
    return group_renamed_tickers(read_history(spark, data_dir))


def _find_ticker_components(bars: DataFrame, min_days: int) -> DataFrame:
    """Return connected components as ticker-to-root edges, without enumerating all ticker pairs.

    The first pass pairs each ticker only with the smallest ticker sharing the bar, which links any
    number of exact duplicates in linear time. Edges can then be missing only for bars that still
    span multiple components, so the second pass searches only those.
    """
    shared_bars = materialize(_find_shared_bars(bars))
    components = find_connected_components(
        _find_frequent_keys(shared_bars, ["ticker", "hub"], min_days)
    )

    cross_component_bars = _find_cross_component_bars(
        with_root(shared_bars, components)
    )
    candidate_tickers = materialize(
        _find_frequent_keys(cross_component_bars, ["ticker"], min_days)
    )
    if candidate_tickers.isEmpty():
        return components
    cross_component_bars = materialize(
        cross_component_bars.join(candidate_tickers, "ticker")
    )
    ticker_bars = cross_component_bars.select("ticker", *_BAR_COLUMNS)
    candidate_bars = skew_join(
        _suspected_pairs(cross_component_bars, min_days), ticker_bars, ["ticker"]
    )
    matched_bars = candidate_bars.join(
        ticker_bars.withColumnRenamed("ticker", "other"), ["other", *_BAR_COLUMNS]
    )
    return find_connected_components(
        components.union(
            _find_frequent_keys(matched_bars, ["ticker", "other"], min_days)
        )
    )


def _suspected_pairs(disputed: DataFrame, min_days: int) -> DataFrame:
    """Generate candidate `ticker, other` pairs across components using prefix filtering.

    Each ticker's `min_days - 1` most common bars are dropped, so a few placeholder bars shared by
    all tickers produce no candidates. Every pair sharing `min_days` bars is still included, since
    its rarest shared bar cannot be dropped. The join to tickers outside each bar's main component
    is salted to spread common bars across tasks.
    """
    frequency_window = Window.partitionBy("ticker").orderBy(
        F.desc("holders"), *_BAR_COLUMNS
    )
    ranked = disputed.withColumn("place", F.row_number().over(frequency_window))
    rare_bars = ranked.filter(F.col("place") >= min_days)
    num_salts_sql = f"ceil(holders / {_HOLDERS_PER_TASK})"
    replicated = rare_bars.filter("root != main_root").selectExpr(
        *_BAR_COLUMNS,
        "ticker AS other",
        "root AS other_root",
        f"explode(sequence(0, {num_salts_sql} - 1)) AS part",
    )
    salted = rare_bars.withColumn(
        "part", F.expr(f"pmod(xxhash64(ticker), {num_salts_sql})")
    )
    pairs = salted.join(replicated, [*_BAR_COLUMNS, "part"]).filter(
        "root != other_root"
    )
    return pairs.select("ticker", "other").distinct()


def _find_shared_bars(bars: DataFrame) -> DataFrame:
    """Return each ticker's bars shared with another ticker, with the smallest ticker as `hub`.

    Nearly all bars are unique, so counting hashes filters them out without shuffling full rows.
    """
    hashed = bars.withColumn("digest", F.xxhash64(*_BAR_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    ticker_bars = (
        hashed.join(duplicate_hashes, "digest", "left_semi").drop("digest").distinct()
    )
    bar_stats = ticker_bars.groupBy(*_BAR_COLUMNS).agg(
        F.min("ticker").alias("hub"), F.count("*").alias("n")
    )
    return skew_join(ticker_bars, bar_stats.filter("n > 1").drop("n"), _BAR_COLUMNS)


def _find_cross_component_bars(ticker_bars: DataFrame) -> DataFrame:
    """Return rows whose bar appears in multiple components.

    `main_root` identifies the component with the most tickers sharing the bar.
    """
    component_counts = ticker_bars.groupBy(*_BAR_COLUMNS, "root").agg(
        F.count("*").alias("holders")
    )
    bar_stats = component_counts.groupBy(*_BAR_COLUMNS).agg(
        F.max(F.struct("holders", "root"))["root"].alias("main_root"),
        F.count("*").alias("roots"),
        F.sum("holders").alias("holders"),
    )
    return skew_join(ticker_bars, bar_stats.filter("roots > 1"), _BAR_COLUMNS)


def _find_frequent_keys(df: DataFrame, key: list[str], min_days: int) -> DataFrame:
    """Return the values of `key` that occur on at least `min_days` distinct days."""
    day_counts = df.groupBy(*key).agg(F.count_distinct("report_date").alias("days"))
    return day_counts.filter(F.col("days") >= min_days).select(*key)
