"""Daily return series stored one per row, and tiled matrix operations for comparing them.

A series is `ticker, days, values`: day numbers and their values, bounded in size by the number of
calendar days. Pairwise comparison would shuffle each series once per pair. Instead, a tile sends
two blocks of series to one task, which multiplies them as matrices and emits only the requested
results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from closebook.functions.prices import clip_return
from closebook.operators.daily import daily_returns
from closebook.session import repartition_by_size

SERIES_COLUMNS = ("ticker", "days", "values")
MIN_PROFILE_RETURNS = 100

# Approximate maximum number of values per block (32 MB). Blocks are multiplied in row strips.
_MAX_BLOCK_VALUES = 4_000_000
SERIES_PER_STRIP = 512
_MIN_BLOCKS = 5


def build_return_series(closes_df: DataFrame, min_returns: int = 1) -> DataFrame:
    """Build a daily return series for each ticker with at least `min_returns` returns."""
    series_df = _collect_series(
        daily_returns(closes_df).withColumnRenamed("daily_return", "value")
    )
    return series_df.filter(F.size("days") >= min_returns)


def return_profiles(closes_df: DataFrame) -> DataFrame:
    """Build mean-centred, unit-norm series of clipped returns, excluding short and constant ones.

    The dot product of two profiles is their correlation, with missing days imputed as the mean.
    """
    returns_df = daily_returns(closes_df).withColumn(
        "value", clip_return(F.col("daily_return"))
    )
    series_df = _collect_series(
        returns_df, "avg(value) AS mean", "sqrt(var_pop(value) * count(*)) AS norm"
    )
    eligible_df = series_df.filter(f"size(days) >= {MIN_PROFILE_RETURNS} AND norm > 0")
    normalized = F.expr("transform(values, value -> (value - mean) / norm)")
    return eligible_df.select("ticker", "days", normalized.alias("values"))


def as_matrix(
    series: pa.Table | pa.RecordBatch,
    axis: np.ndarray | None = None,
    absent: float = 0.0,
) -> np.ndarray:
    """Build a dense matrix with one row per series and one column per day of the sorted `axis`.

    `axis` defaults to the days present in the series. Missing values are filled with `absent`.
    """
    days = pc.list_flatten(series["days"]).to_numpy()
    if axis is None:
        axis = np.unique(days)
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    matrix = np.full((series.num_rows, len(axis)), absent)
    matrix[row_indices, np.searchsorted(axis, days)] = pc.list_flatten(
        series["values"]
    ).to_numpy()
    return matrix


def day_axis(series_df: DataFrame) -> np.ndarray:
    """Return the sorted distinct days on which any series has a value."""
    day_rows = series_df.select(F.explode("days")).distinct().collect()
    return np.sort(np.array([row[0] for row in day_rows], dtype=np.int32))


def compute_block_sizing(series_df: DataFrame) -> tuple[int, int]:
    """Return the total number of series and the number of series per block.

    Each series is shuffled once per block, so blocks are as large as a task can hold. Smaller
    blocks are used only when there are too few series to keep the cores busy.
    """
    num_series, max_length = series_df.agg(F.count("*"), F.max(F.size("days"))).first()
    return num_series, 1 + min(
        num_series // _MIN_BLOCKS, _MAX_BLOCK_VALUES // (max_length or 1)
    )


def count_blocks(members_df: DataFrame, group_key: str, block_size: int) -> DataFrame:
    """Return the number of `blocks` each group needs, at about `block_size` series per block."""
    return members_df.groupBy(group_key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )


def assigned_block_id() -> Column:
    """Hash `ticker` to a block id, using the group's block count in the `blocks` column."""
    return F.pmod(F.xxhash64("ticker"), "blocks")


def explode_block_ids() -> Column:
    return F.expr("explode(sequence(0, blocks - 1))")


def pair_tiles(
    series_df: DataFrame, *group_keys: str, blocks: int | None = None
) -> GroupedData:
    """Group series into tiles so that each pair within a group is compared once.

    Each input row carries its group's block count in a `blocks` column. A tile's series are flagged
    `is_row` or `is_column`; in diagonal tiles, both flags are set. For a single group, pass the
    `blocks` argument instead. Each tile then gets its own partition, so a task reads two blocks
    regardless of the number of tiles.
    """
    if blocks:
        series_df = series_df.withColumn("blocks", F.lit(blocks))
    assigned_df = series_df.withColumn("block", assigned_block_id())
    replicated_df = assigned_df.withColumn("partner", explode_block_ids()).selectExpr(
        *group_keys,
        *SERIES_COLUMNS,
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
        "block <= partner AS is_row",
        "block >= partner AS is_column",
    )
    if blocks:
        tile_id = F.expr("int(column_block * (column_block + 1) div 2 + row_block)")
        partitioned_df = replicated_df.withColumn("tile", tile_id).repartitionById(
            blocks * (blocks + 1) // 2, "tile"
        )
        return partitioned_df.groupBy(*group_keys, "tile")
    # Without an explicit repartition, a join could leave all of a group's tiles in one task.
    tile_keys = (*group_keys, "row_block", "column_block")
    return repartition_by_size(replicated_df, *tile_keys).groupBy(*tile_keys)


def get_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's row series and column series."""
    return np.flatnonzero(tile["is_row"].to_numpy()), np.flatnonzero(
        tile["is_column"].to_numpy()
    )


def iter_dot_products(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, all column indices and dot products for each row strip of a tile."""
    vectors = as_matrix(tile)
    row_indices, column_indices = get_tile_indices(tile)
    column_vectors = vectors[column_indices].T
    for start in range(0, len(row_indices), SERIES_PER_STRIP):
        strip_indices = row_indices[start : start + SERIES_PER_STRIP]
        yield strip_indices, column_indices, vectors[strip_indices] @ column_vectors


def distinct_pair_mask(
    row_indices: np.ndarray, column_indices: np.ndarray
) -> np.ndarray:
    """Return a mask selecting the strict upper triangle of a diagonal tile, or else all cells."""
    return ~np.isin(row_indices, column_indices)[:, None] | (
        row_indices[:, None] < column_indices
    )


def _collect_series(daily_df: DataFrame, *aggregates: str) -> DataFrame:
    """Collect each ticker's `value` column into a series, with additional SQL `aggregates`."""
    points = F.expr(
        "collect_list(struct(unix_date(report_date) AS day, value)) AS points"
    )
    collected_df = daily_df.groupBy("ticker").agg(points, *map(F.expr, aggregates))
    return collected_df.selectExpr(
        "* EXCEPT (points)", "points.day AS days", "points.value AS values"
    )
