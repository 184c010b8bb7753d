"""Watchlist analytics: pairwise member correlations and a price index for each list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.joins import skew_join
from closebook.operators.daily import read_daily_closes, cumulative_window
from closebook.operators.series import (
    as_matrix,
    count_blocks,
    explode_block_ids,
    assigned_block_id,
    pair_tiles,
    build_return_series,
)
from closebook.session import materialize
from closebook.sources.inputs import read_input
from closebook.sources.watchlists import cleaned_entries

_LISTS_PER_SALT = 256
_PAIR_COLUMNS = ("ticker_a", "ticker_b")
_CORRELATION_SCHEMA = "ticker_a string, ticker_b string, list_count long, day_count long, correlation double"

# A one-pass variance below this fraction of the sum of squares suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def with_series(members: DataFrame, series: DataFrame) -> DataFrame:
    """Inner-join each `list_id, ticker` row to the ticker's series.

    The join is salted to handle skew: a ticker on many lists has its series replicated once per
    salt, and its lists are hashed across the salts.
    """
    salt_counts = members.groupBy("ticker").agg(
        F.ceil(F.count("*") / _LISTS_PER_SALT).alias("copies")
    )
    salt = F.expr("pmod(xxhash64(list_id), copies)")
    all_salts = F.expr("explode(sequence(0, copies - 1))")
    salted_members = skew_join(members, salt_counts, ["ticker"]).withColumn(
        "copy", salt
    )
    # Force sort-merge joins: Spark estimates an array as one value and would broadcast the series.
    salted_series = (
        series.hint("merge").join(salt_counts, "ticker").withColumn("copy", all_salts)
    )
    return (
        salted_series.hint("merge")
        .join(salted_members, ["ticker", "copy"])
        .drop("copy", "copies")
    )


def compute_member_correlations(
    closes: DataFrame,
    watchlists: DataFrame,
    min_days: int = 30,
    block_members: int = 256,
) -> DataFrame:
    """Correlate the returns of each ticker pair that shares a list and at least `min_days` dates.

    Pairs are counted using ticker names only. Each correlation is then computed once, in a tile of
    the pair's first list, and series are shuffled only to the lists that need them for such a pair.
    """
    tile_keys = ["list_id", "row_block", "column_block"]

    def correlate_tile(series: pa.Table, pairs: pa.Table) -> pa.Table:
        returns = as_matrix(series, absent=np.nan)
        tickers = series["ticker"].combine_chunks()
        x_idx, y_idx = (
            pc.index_in(pairs[column], tickers).to_numpy() for column in _PAIR_COLUMNS
        )
        day_counts, correlation = _pearson(returns, x_idx, y_idx, min_days)
        result = pairs.select([*_PAIR_COLUMNS, "list_count"]).append_column(
            "day_count", [day_counts]
        )
        result = result.append_column(
            "correlation", pa.array(correlation, from_pandas=True)
        )
        return result.filter(day_counts >= min_days)

    series = materialize(build_return_series(closes, min_days))
    members = skew_join(
        _distinct_members(watchlists), series.select("ticker"), ["ticker"]
    )
    members = skew_join(
        members, count_blocks(members, "list_id", block_members), ["list_id"]
    )
    pairs = materialize(_build_member_pairs(members))
    paired_members = pairs.select(
        "list_id", "blocks", F.explode(F.array(*_PAIR_COLUMNS)).alias("ticker")
    )
    tiles = pair_tiles(
        with_series(materialize(paired_members.distinct()), series), "list_id"
    )
    return tiles.cogroup(pairs.groupBy(*tile_keys)).applyInArrow(
        correlate_tile, _CORRELATION_SCHEMA
    )


def _build_member_pairs(members: DataFrame) -> DataFrame:
    """Return each ticker pair with its `list_count` and its tile in the first list it shares."""
    with_blocks = members.withColumn("block", assigned_block_id())
    left = with_blocks.withColumn("partner", explode_block_ids()).withColumnRenamed(
        "ticker", "ticker_a"
    )
    right = with_blocks.selectExpr("list_id", "block AS partner", "ticker AS ticker_b")
    tile = F.struct(
        "list_id",
        "blocks",
        F.least("block", "partner").alias("row_block"),
        F.greatest("block", "partner").alias("column_block"),
    )
    return (
        left.join(right, ["list_id", "partner"])
        .where("ticker_a < ticker_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("list_count"), F.min(tile).alias("tile"))
        .select(*_PAIR_COLUMNS, "list_count", "tile.*")
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of symbols on the same watchlist, to find redundant ones.

    Returns one row per pair with at least 30 common dates; `list_count` is the number of lists that
    contain both symbols.
    """
    watchlists = read_input(spark, data_dir, "watchlists")
    return compute_member_correlations(read_daily_closes(spark, data_dir), watchlists)


def compute_watchlist_returns(closes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute `member_count` and `mean_return` per list and date, over members with a return."""
    series = with_series(_distinct_members(watchlists), build_return_series(closes))
    returns = series.selectExpr(
        "list_id", "inline(arrays_zip(days, values)) AS (day, change)"
    )
    return returns.groupBy(
        "list_id", F.date_from_unix_date("day").alias("report_date")
    ).agg(F.count("*").alias("member_count"), F.avg("change").alias("mean_return"))


def compute_watchlist_indexes(
    closes: DataFrame, watchlists: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compound each list's mean return. A member counts only on days when it has a return."""
    level = base_level * F.product(1 + F.col("mean_return")).over(
        cumulative_window("list_id")
    )
    return (
        compute_watchlist_returns(closes, watchlists)
        .withColumn("index_level", level)
        .drop("mean_return")
    )


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted price index for each watchlist, so that lists can be compared.

    The index starts from 100 and compounds the mean daily return of the members that have one.
    """
    watchlists = read_input(spark, data_dir, "watchlists")
    return compute_watchlist_indexes(read_daily_closes(spark, data_dir), watchlists)


def _distinct_members(watchlists: DataFrame) -> DataFrame:
    return cleaned_entries(watchlists).withColumnRenamed("symbol", "ticker").distinct()


def _pearson(
    returns: np.ndarray, x_idx: np.ndarray, y_idx: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation of each row pair `x_idx[i]`, `y_idx[i]`.

    NaN in `returns` marks a missing day, which is excluded pairwise. The correlation is NaN if
    either series is constant.
    """
    present = np.isfinite(returns).astype(float)
    values = np.nan_to_num(returns)
    day_counts = (present @ present.T)[x_idx, y_idx]
    sums = values @ present.T
    squares = (values * values) @ present.T
    sum_x = sums[x_idx, y_idx]
    sum_y = sums[y_idx, x_idx]
    squares_x = day_counts * squares[x_idx, y_idx]
    squares_y = day_counts * squares[y_idx, x_idx]
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    products = day_counts * (values @ values.T)[x_idx, y_idx]
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (products - sum_x * sum_y) / np.sqrt(scaled_var_x * scaled_var_y)

    unstable = (scaled_var_x < _CANCELLATION_THRESHOLD * squares_x) | (
        scaled_var_y < _CANCELLATION_THRESHOLD * squares_y
    )
    for pair in np.flatnonzero(unstable & (day_counts >= min_days)):
        pair_returns = returns[[x_idx[pair], y_idx[pair]]]
        pair_returns = pair_returns[:, np.isfinite(pair_returns).all(axis=0)]
        correlation[pair] = (
            np.corrcoef(pair_returns)[0, 1]
            if np.ptp(pair_returns, axis=1).all()
            else np.nan
        )
    return day_counts.astype(np.int64), np.clip(correlation, -1, 1)
